SELECT region, site, display_date, row_id, species, cover FROM {dominant_species}
