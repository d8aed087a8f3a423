SELECT region, site, display_date, row_id, species, cover FROM {site_cover_ranks} WHERE cover_rank = 1
