SELECT * EXCLUDE (cover_rank) FROM {site_cover_ranks}
