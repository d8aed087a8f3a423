WITH anomalies AS (
    SELECT region, reading, round(value - avg(value) OVER survey, 11) AS dx,
           round(cover - avg(cover) OVER survey, 11) AS dy
    FROM (SELECT *, list_sum([least(greatest(s, 0), 3) FOR s IN scores]) AS cover FROM {visited})
    UNPIVOT (value FOR reading IN (
        water_depth_cm, secchi_cm, water_temp_c, ph, conductivity_us, oxygen_mg_l, floc_cm))
    WHERE value >= 0 AND region IS NOT NULL AND survey_number IS NOT NULL
    WINDOW survey AS (PARTITION BY region, survey_number, reading))
SELECT region, reading, count(*) AS n_visits,
       sum(dx * dy) / nullif(sqrt(sum(dx * dx) * sum(dy * dy)), 0) AS correlation,
       sum(dx * dy) / nullif(sum(dx * dx), 0) AS cover_per_unit
FROM anomalies
GROUP BY ALL
