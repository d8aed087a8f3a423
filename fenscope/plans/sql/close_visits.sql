-- Ordered pairs of a survey's visits that lie within 500 m, each visit with itself included.
SELECT region, survey_number, a.row_id AS row_a, b.row_id AS row_b, a.site AS site_a, b.site AS site_b,
       a.total AS total_a, b.total AS total_b
FROM {located} a JOIN {located} b USING (region, survey_number)
WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.lat_dd - b.lat_dd) / 2) ^ 2
    + cos(radians(a.lat_dd)) * cos(radians(b.lat_dd)) * sin(radians(a.long_dd - b.long_dd) / 2) ^ 2))) <= 500
