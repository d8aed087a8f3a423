WITH listed AS (
    SELECT region, survey_number, site,
           bool_or(sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')) AS visited
    FROM site_visits
    WHERE region IS NOT NULL AND site IS NOT NULL AND survey_number IS NOT NULL
    GROUP BY ALL),
sites AS (SELECT region, site, min(survey_number) AS low, max(survey_number) AS high FROM listed GROUP BY ALL)
SELECT region, survey_number, count(visited) AS n_listed, count(*) FILTER (visited) AS n_visited,
       n_visited / n_listed AS visited_share, count(*) FILTER (low = survey_number) AS n_new,
       count(*) FILTER (visited IS NULL AND low < survey_number AND survey_number < high) AS n_omitted
FROM (SELECT DISTINCT region, survey_number FROM listed)
JOIN sites USING (region)
LEFT JOIN listed USING (region, survey_number, site)
GROUP BY region, survey_number
