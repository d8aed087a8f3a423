-- Observations on the maps, with their survey's month label.
SELECT *, strftime(min(visit_date) OVER (PARTITION BY region, survey_number), '%Y %b') AS display_date
FROM {observations} JOIN {snap_coordinates} USING (row_id)
WHERE region IS NOT NULL
