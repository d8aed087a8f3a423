SELECT * FROM {reproject_to_lonlat}
WHERE outline_name IN (SELECT trim(outline_name, ' ') FROM region_catalog)
