-- Two outlines are cut into slabs at every vertex and crossing. Widths change linearly within a slab, so the
-- stretches of its middle line, times its height, add up to the areas.
WITH vertices AS (
    SELECT ['stored', outline_name] AS name, feature_id, ring_id, vertex_seq, lon, lat FROM outline_points
    UNION ALL SELECT ['layer', outline_name], feature_id, ring_id, vertex_seq, lon, lat FROM {reproject_to_lonlat}),
all_edges AS (
    SELECT name, lon AS x0, lat AS y0, coalesce(lead(lon) OVER ring, first_value(lon) OVER ring) AS x1,
           coalesce(lead(lat) OVER ring, first_value(lat) OVER ring) AS y1
    FROM vertices WINDOW ring AS (PARTITION BY name, feature_id, ring_id ORDER BY vertex_seq)
    QUALIFY x0 != x1 OR y0 != y1),
originals AS (
    SELECT name, min(name) OVER (PARTITION BY list_sort(list(list_sort([[x0, y0], [x1, y1]])))) AS original
    FROM all_edges GROUP BY name),
edges AS (FROM all_edges WHERE name IN (SELECT original FROM originals) AND y0 != y1),
boxes AS (
    SELECT name, min(least(x0, x1)) AS w, max(greatest(x0, x1)) AS e, min(least(y0, y1)) AS s, max(greatest(y0, y1)) AS n
    FROM edges GROUP BY name),
pairs AS (
    SELECT p.name AS a, q.name AS b, unnest(list_distinct([p.name, q.name])) AS name
    FROM boxes p JOIN boxes q ON p.name <= q.name AND p.w < q.e AND q.w < p.e AND p.s < q.n AND q.s < p.n),
drawn AS (
    SELECT *, least(y0, y1) AS low, greatest(y0, y1) AS high, (x1 - x0) / (y1 - y0) AS slope
    FROM pairs JOIN edges USING (name)),
cuts AS (
    SELECT a, b, unnest([y0, y1]) AS y FROM drawn
    UNION
    SELECT a, b, p.y0 + (q.x0 - p.x0 + q.slope * (p.y0 - q.y0)) / (p.slope - q.slope) AS y
    FROM drawn p JOIN drawn q USING (a, b)
    WHERE p.slope < q.slope AND y > greatest(p.low, q.low) AND y < least(p.high, q.high)),
slabs AS (SELECT a, b, y AS south, lead(y) OVER (PARTITION BY a, b ORDER BY y) AS north FROM cuts),
stretches AS (
    SELECT a, b, south, north, (lead(x) OVER line - x) * (north - south) AS area,
           count_if(name = a) OVER line % 2 = 1 AND count_if(name = b) OVER line % 2 = 1 AS in_both
    FROM (SELECT *, x0 + slope * ((south + north) / 2 - y0) AS x
          FROM slabs JOIN drawn USING (a, b) WHERE low <= south AND north <= high)
    WINDOW line AS (PARTITION BY a, b, south ORDER BY x ROWS UNBOUNDED PRECEDING)),
areas AS (
    SELECT a, b, sum(area) AS area, min(south) AS south, max(north) AS north
    FROM stretches WHERE in_both AND area > 1e-11 * (north - south) GROUP BY a, b HAVING sum(area) >= 1e-12),
listed AS (
    SELECT a, b, b AS shown, area FROM areas WHERE a < b
    UNION ALL SELECT a, b, name, area FROM areas JOIN originals ON a = original AND b = original AND name != original)
SELECT l.a[1] AS source_a, l.a[2] AS outline_a, shown[1] AS source_b, shown[2] AS outline_b,
       l.area * pow(111195, 2) / 10000
           * cos(radians((greatest(p.south, q.south) + least(p.north, q.north)) / 2)) AS shared_ha,
       l.area / p.area AS share_a, l.area / q.area AS share_b
FROM listed l JOIN areas p ON p.a = l.a AND p.b = l.a JOIN areas q ON q.a = l.b AND q.b = l.b
