SELECT row_id, species, coalesce(cover, 0) AS cover FROM {observations}
