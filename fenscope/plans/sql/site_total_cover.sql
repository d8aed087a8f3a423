SELECT region, site, display_date, coalesce(sum(cover), 0) AS total_cover
FROM {labelled_observations}
GROUP BY ALL
