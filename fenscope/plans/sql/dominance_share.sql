WITH tops AS (
    SELECT DISTINCT region, survey_number, site, IF(present, species, 'BARE') AS state
    FROM {site_observations}
    QUALIFY nullif(cover, 0) IS NOT DISTINCT FROM
        max(nullif(cover, 0)) OVER (PARTITION BY region, survey_number, site))
SELECT region, survey_number, state, sum(weight) AS site_weight, n_sites, site_weight / n_sites AS site_share
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY region, survey_number, site) AS weight,
             count(DISTINCT site) OVER (PARTITION BY region, survey_number) AS n_sites
      FROM tops)
GROUP BY region, survey_number, state, n_sites
