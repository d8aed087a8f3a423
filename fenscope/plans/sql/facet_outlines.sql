SELECT region, survey_number, display_date, outline_name, feature_id, ring_id, vertex_seq, lon, lat
FROM {survey_facets} JOIN {current_entries} USING (region) JOIN outline_points USING (outline_name)
