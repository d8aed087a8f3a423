SELECT region, display_date,
       dense_rank() OVER (PARTITION BY region
                          ORDER BY display_date IS NULL, mean_survey NULLS LAST, display_date)::INT AS facet_position,
       site, row_id, species, cover, x, y, 'Dominant SAV Over Time in ' || display_name AS title
FROM (SELECT *, avg(survey_number) OVER (PARTITION BY region, display_date) AS mean_survey
      FROM {codominant_species} JOIN {current_entries} USING (region))
QUALIFY cover IS NOT NULL
