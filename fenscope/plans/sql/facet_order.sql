SELECT region, display_date,
       row_number() OVER (PARTITION BY region ORDER BY display_date IS NULL, avg(survey_number) NULLS LAST,
                          display_date)::INT AS facet_position
FROM {weakest_species}
GROUP BY region, display_date
