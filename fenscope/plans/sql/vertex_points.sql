SELECT v.*, crs_kind, IF(crs_kind = 'transverse_mercator', lon0, NULL) AS central_meridian,
       IF(crs_kind = 'transverse_mercator', unit, NULL) AS unit_m
FROM {outline_vertices} v JOIN {coordinate_systems} USING (outline_name, feature_id)
