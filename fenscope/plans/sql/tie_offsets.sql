SELECT row_id, species, tie_count, tie_order, x, y FROM {codominant_species}
