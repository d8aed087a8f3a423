SELECT region, display_date,
       dense_rank() OVER (PARTITION BY region
                          ORDER BY display_date IS NULL, mean_survey NULLS LAST, display_date)::INT AS facet_position,
       site, total_cover, IF(low = high, 0.5, (total_cover - low) / (high - low)) AS scaled_cover, x, y,
       'Vegetation Over Time in ' || display_name AS title
FROM (SELECT *, avg(survey_number) OVER (PARTITION BY region, display_date) AS mean_survey,
             min(total_cover) OVER (PARTITION BY region) AS low,
             max(total_cover) OVER (PARTITION BY region) AS high
      FROM {weakest_species} JOIN {current_entries} USING (region))
