SELECT IF(grouping(visit_date) = 1, 'survey', 'day') AS grain, region, min(visit_date) AS first_date,
       min(survey_number) AS survey_min, species, max(survey_number) AS survey_max,
       survey_max::BIGINT - survey_min AS survey_mismatch, count(*) AS n_visits,
       count(*) FILTER (present) AS n_present, n_present / n_visits AS frequency,
       coalesce(sum(cover), 0) AS abundance
FROM {observations}
GROUP BY GROUPING SETS ((region, species, survey_number), (region, species, visit_date))
