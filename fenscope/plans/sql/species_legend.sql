SELECT region, species, legend_position, label, colour, bool_or(present) AS recorded
FROM {observations}
JOIN (VALUES (1, 'Ceratophyllum', '#E69F00'), (2, 'Chara', '#56B4E9'), (3, 'Hydrilla', '#009E73'),
             (4, 'Najas guadalupensis', '#F0E442'), (5, 'Najas marina', '#0072B2'),
             (6, 'Potamogeton', '#D55E00'), (7, 'Utricularia', '#CC79A7'), (8, 'Vallisneria', '#999999'))
    AS legend(legend_position, label, colour) ON species = upper(replace(label, ' ', '_'))
WHERE region IS NOT NULL
GROUP BY ALL
