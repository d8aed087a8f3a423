SELECT region, site, display_date, row_id, species, score AS cover,
       IF(present, row_number() OVER placed, NULL) AS cover_order,
       IF(present, rank() OVER ranked, row_number() OVER placed) AS cover_rank
FROM (SELECT *, nullif(cover, 0) AS score FROM {labelled_observations})
WINDOW ranked AS (PARTITION BY region, site, display_date ORDER BY score DESC NULLS LAST),
       placed AS (PARTITION BY region, site, display_date ORDER BY score DESC NULLS LAST, species_ord, row_id)
