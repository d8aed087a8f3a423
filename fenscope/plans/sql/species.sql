-- The species and their places in column order.
SELECT * FROM (VALUES (1, 'CHARA'), (2, 'CERATOPHYLLUM'), (3, 'HYDRILLA'), (4, 'NAJAS_GUADALUPENSIS'),
                      (5, 'NAJAS_MARINA'), (6, 'POTAMOGETON'), (7, 'VALLISNERIA'), (8, 'UTRICULARIA'))
    AS species(species_ord, species)
