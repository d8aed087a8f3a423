SELECT * EXCLUDE (cover_order) FROM {site_cover_ranks}
