WITH gaps AS (
    SELECT *, epoch_us(visit_ts) - epoch_us(lag(visit_ts) OVER (PARTITION BY region ORDER BY visit_ts)) AS gap
    FROM {visited}
    WHERE region IS NOT NULL AND visit_ts IS NOT NULL)
SELECT region, min(visit_ts) AS first_ts, max(visit_ts) AS last_ts, count(*) AS n_visits,
       min(survey_number) AS survey_min, max(survey_number) AS survey_max
FROM (SELECT *, count(*) FILTER (gap > 336 * 3600e6) OVER (PARTITION BY region ORDER BY visit_ts) AS campaign
      FROM gaps)
GROUP BY region, campaign
