WITH sites AS (
    SELECT region, survey_number, site, species, bool_or(present) AS present,
           dense_rank() OVER (PARTITION BY region ORDER BY survey_number) AS place
    FROM {site_observations}
    GROUP BY region, survey_number, site, species)
SELECT b.region, b.survey_number, b.species, a.survey_number AS previous_number,
       count(*) FILTER (b.present AND NOT a.present) AS n_gained,
       count(*) FILTER (a.present AND NOT b.present) AS n_lost,
       count(*) FILTER (a.present AND b.present) AS n_held,
       count(*) FILTER (NOT a.present AND NOT b.present) AS n_absent,
       (n_gained + n_lost) / nullif(n_gained + n_lost + n_held, 0) AS turnover
FROM sites a
JOIN sites b ON a.region = b.region AND a.site = b.site AND a.species = b.species AND a.place + 1 = b.place
GROUP BY b.region, b.survey_number, b.species, a.survey_number
