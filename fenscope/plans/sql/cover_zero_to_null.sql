SELECT row_id, species, nullif(cover, 0) AS cover FROM {observations}
