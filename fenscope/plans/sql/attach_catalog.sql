SELECT row_id, region, outline_name, display_name FROM {visited} JOIN {current_entries} USING (region)
