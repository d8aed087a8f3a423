WITH sites AS (
    SELECT region, site, survey_number, max(total) <= 0 AS bare, min(visit_date) AS first_date,
           row_number() OVER (PARTITION BY region, site ORDER BY survey_number) AS place
    FROM {site_observations}
    GROUP BY region, site, survey_number),
runs AS (
    SELECT region, site, min(survey_number) AS first_survey, max(survey_number) AS last_survey,
           count(*) AS n_surveys, first(first_date ORDER BY place) AS since, max(place) + 1 AS place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY region, site ORDER BY place) AS run
          FROM sites WHERE bare)
    GROUP BY region, site, run)
SELECT region, site, first_survey, last_survey, n_surveys, survey_number AS recovery_survey,
       (first_date - since)::INT AS days_to_recovery
FROM runs LEFT JOIN sites USING (region, site, place)
