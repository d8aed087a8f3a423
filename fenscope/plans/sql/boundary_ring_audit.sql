WITH edges AS (
    SELECT *, x - first_value(x) OVER ring AS ax, y - first_value(y) OVER ring AS ay,
           coalesce(lead(x) OVER ring - first_value(x) OVER ring, 0) AS bx,
           coalesce(lead(y) OVER ring - first_value(y) OVER ring, 0) AS "by"
    FROM {outline_vertices}
    WINDOW ring AS (PARTITION BY outline_name, feature_id, ring_id ORDER BY vertex_seq))
SELECT outline_name, feature_id, ring_id, count(x)::INT AS n_vertices,
       (count(DISTINCT (x, y)) FILTER (x IS NOT NULL))::INT AS n_distinct,
       n_vertices > 1 AND arg_max(ax = 0 AND ay = 0, vertex_seq) AS is_closed,
       coalesce(sum(sqrt((bx - ax) ^ 2 + ("by" - ay) ^ 2)), 0) AS perimeter,
       IF(n_distinct < 3, 0, sum(ax * "by" - bx * ay) / 2) AS signed_area
FROM (SELECT outline_name, feature_id, generate_subscripts(rings, 1) - 1 AS ring_id FROM boundary_features)
LEFT JOIN edges USING (outline_name, feature_id, ring_id)
GROUP BY outline_name, feature_id, ring_id
