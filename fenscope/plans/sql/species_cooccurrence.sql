SELECT a.region, a.species AS species_a, b.species AS species_b,
       count(*) FILTER (a.present AND b.present) AS n_both,
       count(*) FILTER (a.present AND NOT b.present) AS n_only_a,
       count(*) FILTER (b.present AND NOT a.present) AS n_only_b,
       count(*) FILTER (NOT a.present AND NOT b.present) AS n_neither,
       n_both / nullif(n_both + n_only_a + n_only_b, 0) AS jaccard,
       n_both / count(*) / nullif(avg(a.present::INT) * avg(b.present::INT), 0) AS lift
FROM {observations} a JOIN {observations} b ON a.row_id = b.row_id AND a.species < b.species
WHERE a.region IS NOT NULL
GROUP BY a.region, a.species, b.species
