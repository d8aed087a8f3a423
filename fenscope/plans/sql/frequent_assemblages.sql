WITH RECURSIVE found AS (SELECT row_id, taxon FROM {taxa_found}),
subsets AS (
    SELECT row_id, taxon AS assemblage, taxon AS last_taxon, 1 AS n_taxa FROM found
    UNION ALL
    SELECT row_id, assemblage || '+' || taxon, taxon, n_taxa + 1
    FROM subsets JOIN found USING (row_id)
    WHERE taxon > last_taxon)
SELECT assemblage, n_taxa, count(*) AS n_visits, count(*) / n_all AS support
FROM subsets, (SELECT count(*) AS n_all FROM {visited})
WHERE n_taxa > 1
GROUP BY assemblage, n_taxa, n_all
HAVING count(*) * 500 >= n_all
