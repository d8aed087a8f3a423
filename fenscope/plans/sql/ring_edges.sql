-- The edges of every stored ring, closed.
SELECT *, coalesce(lead(lon) OVER ring, first_value(lon) OVER ring) AS lon_end,
       coalesce(lead(lat) OVER ring, first_value(lat) OVER ring) AS lat_end
FROM outline_points
WINDOW ring AS (PARTITION BY outline_name, feature_id, ring_id ORDER BY vertex_seq)
