-- Going through decimal text makes a coordinate that looks half-way exactly half-way.
SELECT row_id, long_dd AS lon, lat_dd AS lat,
       round_even((long_dd::VARCHAR::DECIMAL(30, 18) * 1000)::DOUBLE, 0) / 1000 AS x,
       round_even((lat_dd::VARCHAR::DECIMAL(30, 18) * 1000)::DOUBLE, 0) / 1000 AS y
FROM {visited}
WHERE lat_dd IS NOT NULL
