SELECT a.*,
       CASE figure
           WHEN 'SAV_Over_Time' THEN (SELECT count(*) FROM {codominant_map_points} WHERE region = a.region)
           WHEN 'Total_SAV_Over_Time' THEN (SELECT count(*) FROM {total_cover_map_points} WHERE region = a.region)
           ELSE (SELECT count(*) FROM {survey_statistics} WHERE region = a.region)
       END AS row_count,
       IF(figure LIKE '%Over_Time', (SELECT count(*) FROM {facet_outlines} WHERE region = a.region), 0) AS outline_rows
FROM {artifact_names} a
