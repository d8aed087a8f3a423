WITH totals AS (
    SELECT *, coalesce(sum(cover) OVER (PARTITION BY region, site, display_date), 0) AS total_cover
    FROM {labelled_observations}),
tied AS (
    SELECT *, count(*) OVER site_month AS tie_count,
           row_number() OVER (site_month ORDER BY species_ord, row_id) AS tie_order
    FROM totals SEMI JOIN (FROM {site_cover_ranks} WHERE cover_rank = 1) USING (row_id, species)
    WINDOW site_month AS (PARTITION BY region, site, display_date))
SELECT region, site, display_date, row_id, species, nullif(cover, 0) AS cover, total_cover, survey_number,
       visit_date, water_year, season, cell, lat, lon,
       x + 0.002 * coalesce([[0], [1, -1], [0, -1, 1], [0, -1, 0, 1]][tie_count][tie_order], 0) AS x,
       y + 0.002 * IF(tie_count = 4, [-1, 0, 1, 0][tie_order], 0) AS y, tie_count, tie_order
FROM tied
