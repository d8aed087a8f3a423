WITH profiles AS (
    SELECT region, survey_number, species, avg(IF(cover > 0, cover, 0)) AS mean
    FROM {observations}
    GROUP BY ALL)
SELECT region, a.survey_number AS survey_a, b.survey_number AS survey_b,
       sum(abs(a.mean - b.mean)) / nullif(sum(a.mean + b.mean), 0) AS dissimilarity
FROM profiles a JOIN profiles b USING (region, species)
WHERE a.survey_number < b.survey_number
GROUP BY ALL
