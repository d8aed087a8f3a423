-- One row per visit and species.
SELECT *, scores[species_ord] AS cover, coalesce(cover <> 0, false) AS present
FROM {visited}, {species}
