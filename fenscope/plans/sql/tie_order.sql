SELECT region, site, display_date, row_id, species, cover, tie_order FROM {codominant_species}
