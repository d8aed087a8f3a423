-- The crossings among the stored outlines alone, from all pairs of their segments.
WITH segments AS (
    SELECT *, (outline_name, feature_id, ring_id, vertex_seq) AS name, lon_end - lon AS dx, lat_end - lat AS dy
    FROM {ring_edges}),
pairs AS (
    SELECT a, b, nullif(a.dx * b.dy - a.dy * b.dx, 0) AS turn,
           ((b.lon - a.lon) * b.dy - (b.lat - a.lat) * b.dx) / turn AS along_a,
           ((b.lon - a.lon) * a.dy - (b.lat - a.lat) * a.dx) / turn AS along_b
    FROM segments a JOIN segments b ON a.name < b.name)
SELECT 'stored' AS source_a, a.outline_name AS outline_a, a.feature_id AS feature_a, a.ring_id AS ring_a,
       a.vertex_seq AS vertex_a,
       'stored' AS source_b, b.outline_name AS outline_b, b.feature_id AS feature_b, b.ring_id AS ring_b,
       b.vertex_seq AS vertex_b,
       CASE WHEN (outline_a, feature_a, ring_a) = (outline_b, feature_b, ring_b) THEN 'same_ring'
            WHEN outline_a = outline_b THEN 'same_outline' ELSE 'other_outline' END AS kind,
       a.lon + along_a * a.dx AS lon, a.lat + along_a * a.dy AS lat
FROM pairs
WHERE least(along_a, along_b) > 1e-9 AND greatest(along_a, along_b) < 1 - 1e-9
