SELECT *, IF(display_date IS NULL, NULL, count(*) OVER (PARTITION BY region, display_date)) AS panel_surveys
FROM (SELECT region, survey_number, min(visit_date) AS first_date, max(visit_date) AS last_date,
             count(DISTINCT visit_date) AS field_days, strftime(first_date, '%Y-%m-%d') AS iso_label,
             strftime(first_date, '%Y %b %d') AS day_label, strftime(first_date, '%Y %b') AS month_label,
             strftime(min(visit_date) FILTER (lat_dd IS NOT NULL), '%Y %b') AS display_date
      FROM {visited}
      WHERE region IS NOT NULL
      GROUP BY region, survey_number)
