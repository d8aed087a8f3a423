-- Each listed region's last catalog entry.
SELECT region, trim(outline_name, ' ') AS outline_name, coalesce(display_name, region) AS display_name
FROM region_catalog
WHERE region IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY region)
