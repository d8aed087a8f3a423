SELECT row_id, species, cover FROM {observations}
