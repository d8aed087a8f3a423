-- Species statistics per survey over all its rows.
SELECT region, survey_number, species, min(visit_date) AS survey_date, count(*) AS n_visits,
       count(*) FILTER (present) AS n_present, n_present / n_visits AS frequency,
       coalesce(sum(cover), 0) AS abundance, abundance / 3 / n_visits * 100 AS relative_coverage
FROM {observations}
WHERE region IS NOT NULL
GROUP BY region, survey_number, species
