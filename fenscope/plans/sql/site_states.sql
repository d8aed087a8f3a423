-- What dominates each site in each of its surveys, and in its next one.
SELECT *, lead(state) OVER (PARTITION BY region, site ORDER BY survey_number) AS next_state
FROM (SELECT region, site, survey_number,
             coalesce(first(species ORDER BY cover DESC, species_ord) FILTER (present), 'BARE') AS state
      FROM {site_observations}
      GROUP BY ALL)
