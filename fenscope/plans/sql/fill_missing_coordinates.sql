SELECT v.row_id, v.region, v.site, d.row_id AS donor_row_id, d.lat_dd AS lat, d.long_dd AS lon
FROM (FROM {visited} WHERE lat_dd IS NULL OR long_dd IS NULL) v
LEFT JOIN (FROM {located} WHERE visit_ts IS NOT NULL AND NOT (lat_dd = 0 AND long_dd = 0)) d
    ON IF(v.visit_ts IS NULL, NULL, v.region) = d.region AND v.site = d.site
QUALIFY row_number() OVER (
    PARTITION BY v.row_id ORDER BY abs(epoch_us(v.visit_ts) - epoch_us(d.visit_ts)), d.visit_ts, d.row_id) = 1
