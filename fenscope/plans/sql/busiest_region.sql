-- The region with the most rows in the sheet.
SELECT region FROM site_visits WHERE region IS NOT NULL
GROUP BY region ORDER BY count(*) DESC, region LIMIT 1
