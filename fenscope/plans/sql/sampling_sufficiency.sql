SELECT region, survey_number, n_sites, count(taxon)::INT AS n_taxa,
       (count(*) FILTER (n = 1))::INT AS n_at_one_site, (count(*) FILTER (n = 2))::INT AS n_at_two_sites,
       n_taxa + (1 - 1 / n_sites) * n_at_one_site * (n_at_one_site - 1) / (2 * n_at_two_sites + 2)
           AS estimated_taxa,
       n_taxa / nullif(estimated_taxa, 0) AS completeness
FROM (SELECT region, survey_number, count(DISTINCT site) AS n_sites FROM {site_observations} GROUP BY ALL)
LEFT JOIN (SELECT region, survey_number, taxon, count(DISTINCT site) AS n
           FROM {taxa_found} WHERE site IS NOT NULL GROUP BY ALL) USING (region, survey_number)
GROUP BY region, survey_number, n_sites
