WITH surveys AS (
    SELECT region, survey_number, min(visit_date) AS survey_date FROM {visited} GROUP BY ALL),
ranges AS (
    SELECT region, taxon, min(survey_number) AS first_survey,
           first(survey_date ORDER BY survey_number) AS first_date, max(survey_number) AS last_survey,
           count(DISTINCT survey_number) AS surveys_present
    FROM {taxa_found} JOIN surveys USING (region, survey_number)
    GROUP BY ALL)
SELECT ranges.*, count(*) FILTER (survey_number < first_survey) AS surveys_before,
       count(*) FILTER (survey_number > last_survey) AS surveys_since
FROM ranges JOIN surveys USING (region)
GROUP BY ALL
