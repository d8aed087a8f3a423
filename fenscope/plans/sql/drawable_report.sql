WITH charts(figure, x_title, y_title) AS (
    VALUES ('Abundance', 'Survey Date', 'Abundance'),
           ('Frequency', 'Date', 'Frequency of SAV Occurrence'),
           ('Frequency_with_total_SAV', 'Date', 'Frequency of SAV Occurrence'),
           ('Relative_SAV', 'Survey Date', 'Relative SAV Coverage (%)')),
segments AS (
    SELECT *, CASE figure WHEN 'Abundance' THEN date_label WHEN 'Relative_SAV' THEN strftime(survey_date, '%Y %b')
                          ELSE strftime(survey_date, '%Y %b %d') END AS label,
           CASE figure WHEN 'Abundance' THEN abundance WHEN 'Relative_SAV' THEN relative_coverage ELSE frequency END AS height,
           sum(height) OVER (PARTITION BY region, figure, label ORDER BY layer) AS top
    FROM {bars}, charts),
markers AS (
    SELECT 'SAV_Over_Time' AS figure, * FROM {codominant_map_points}
    UNION ALL BY NAME
    SELECT 'Total_SAV_Over_Time' AS figure, * FROM {total_cover_map_points}),
layers AS (SELECT region, display_date, count(*) AS n, max(aspect) AS aspect FROM {map_outline_paths} GROUP BY ALL)
SELECT region, figure,
       (row_number() OVER (PARTITION BY region, figure ORDER BY min(survey_date) NULLS LAST))::INT AS position,
       label, x_title, y_title, count(*) AS n_marks, min(least(top, top - height)) AS y_min,
       max(greatest(top, top - height)) AS y_max, 0::BIGINT AS n_segments, NULL::DOUBLE AS aspect
FROM segments
GROUP BY region, figure, label, x_title, y_title
UNION ALL
SELECT m.region, figure, facet_position, m.display_date, NULL, NULL, count(*), min(y), max(y),
       coalesce(max(n), 0), max(aspect)
FROM markers m LEFT JOIN layers l ON m.region = l.region AND m.display_date IS NOT DISTINCT FROM l.display_date
GROUP BY m.region, figure, facet_position, m.display_date
