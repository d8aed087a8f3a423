-- The full table of days by numbers: backwards for the most rows that can be kept, then forwards for the choice.
WITH RECURSIVE dated AS (
    SELECT row_id, region, site, CAST(make_timestamp(epoch_us(visit_ts)) AS DATE) AS visit_date, survey_number,
           dense_rank() OVER (PARTITION BY region ORDER BY CAST(make_timestamp(epoch_us(visit_ts)) AS DATE)) AS day
    FROM site_visits WHERE region IS NOT NULL AND visit_ts IS NOT NULL),
tallies AS (SELECT region, day, survey_number AS number, count(*) AS n FROM dated GROUP BY ALL),
most(region, day, number, kept) AS (
    SELECT DISTINCT region, max(day) OVER (PARTITION BY region) + 1, number, 0::BIGINT
    FROM tallies QUALIFY number IS NOT NULL
    UNION ALL
    SELECT m.region, m.day - 1, m.number,
           coalesce(n, 0) + max(kept) OVER (PARTITION BY m.region ORDER BY m.number DESC)
    FROM most m LEFT JOIN tallies t ON t.region = m.region AND t.day = m.day - 1 AND t.number = m.number
    WHERE m.day > 1),
chosen(region, day, proposed_number) AS (
    SELECT region, 0::BIGINT, min(number) FROM most GROUP BY region
    UNION ALL
    SELECT m.region, m.day, first(m.number ORDER BY kept DESC, m.number)
    FROM chosen c JOIN most m ON m.region = c.region AND m.day = c.day + 1 AND m.number >= c.proposed_number
    GROUP BY m.region, m.day)
SELECT row_id, region, site, visit_date, survey_number, proposed_number,
       EXISTS (FROM dated o
               WHERE o.region = d.region AND o.site = d.site AND o.survey_number = proposed_number) AS clash
FROM dated d JOIN chosen USING (region, day)
WHERE survey_number IS DISTINCT FROM proposed_number
