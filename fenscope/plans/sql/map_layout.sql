WITH markers AS (
    SELECT region, 'SAV_Over_Time' AS figure, display_date, site, row_id, species, facet_position, cover AS value
    FROM {codominant_map_points}
    UNION ALL
    SELECT region, 'Total_SAV_Over_Time', display_date, site, NULL, NULL, facet_position, total_cover
    FROM {total_cover_map_points}),
grids AS (
    SELECT region, figure, count(*) AS n, IF(n <= 3, n, ceil(sqrt(n)))::INT AS grid_columns
    FROM (SELECT region, 'SAV_Over_Time' AS figure, display_date FROM {codominant_species}
          UNION SELECT region, figure, display_date FROM markers)
    GROUP BY region, figure),
ranges AS (SELECT region, figure, min(value) AS low, max(value) AS high FROM markers GROUP BY ALL)
SELECT markers.* EXCLUDE (value), ceil(n / grid_columns)::INT AS grid_rows, grid_columns,
       (facet_position - 1) // grid_columns + 1 AS panel_row, (facet_position - 1) % grid_columns + 1 AS panel_column,
       1 + 5 * sqrt(IF(low = high, 0.5, (value - low) / (high - low))) AS marker_size
FROM markers JOIN grids USING (region, figure) JOIN ranges USING (region, figure)
