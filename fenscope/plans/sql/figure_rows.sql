-- The rows of all six figures and of the maps' outlines, each as its key, its exact values and its numbers.
SELECT region, figure, (survey_number, species, row_id, IF(row_id IS NULL, [site, display_date], NULL)) AS key,
       (date_label, x_position, display_date, facet_position, site, title) AS exact,
       [abundance, frequency, relative_coverage, presence_frequency, ymin, ymax, cover, total_cover,
        scaled_cover, x, y] AS numbers
FROM (SELECT 'Abundance' AS figure, * FROM {abundance_series}
      UNION ALL BY NAME SELECT 'Frequency' AS figure, * FROM {frequency_series}
      UNION ALL BY NAME SELECT 'Frequency_with_total_SAV' AS figure, * FROM {frequency_with_presence_series}
      UNION ALL BY NAME SELECT 'Relative_SAV' AS figure, * FROM {relative_coverage_series}
      UNION ALL BY NAME SELECT 'SAV_Over_Time' AS figure, * FROM {codominant_map_points}
      UNION ALL BY NAME SELECT 'Total_SAV_Over_Time' AS figure, * FROM {total_cover_map_points}
      UNION ALL BY NAME SELECT DISTINCT 'outlines' AS figure, region, survey_number, display_date FROM {facet_outlines})
