SELECT region, site, display_date, count(*) AS tie_count FROM {top_species_with_ties} GROUP BY ALL
