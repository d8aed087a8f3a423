-- Cassini grids by Snyder's series in the easting, which holds to about 250 km from the central meridian, and
-- the way back from geocentric coordinates by iteration.
WITH vertices AS (
    SELECT *, f * (2 - f) AS e2, f / (2 - f) AS n
    FROM {outline_vertices} JOIN {coordinate_systems} USING (outline_name, feature_id)),
meridian AS (
    SELECT *, phi0 + ((y - y0) * unit / k0 / a - (3 * e2 / 8 + 3 * e2 ^ 2 / 32 + 45 * e2 ^ 3 / 1024) * sin(2 * phi0)
               + (15 * e2 ^ 2 / 256 + 45 * e2 ^ 3 / 1024) * sin(4 * phi0) - 35 * e2 ^ 3 / 3072 * sin(6 * phi0))
               / (1 - e2 / 4 - 3 * e2 ^ 2 / 64 - 5 * e2 ^ 3 / 256) AS mu
    FROM vertices
    SEMI JOIN (FROM boundary_features WHERE crs_wkt LIKE 'PROJCS%PROJECTION["Cassini%')
        USING (outline_name, feature_id)),
feet AS (
    SELECT *, mu + (3 * n / 2 - 27 * n ^ 3 / 32) * sin(2 * mu) + 21 * n ^ 2 / 16 * sin(4 * mu)
               + 151 * n ^ 3 / 96 * sin(6 * mu) AS foot
    FROM meridian),
offsets AS (
    SELECT *, tan(foot) ^ 2 AS t, e2 / (1 - e2) * cos(foot) ^ 2 AS c,
           (x - x0) * unit / k0 / a * sqrt(1 - e2 * sin(foot) ^ 2) AS d
    FROM feet),
own_datum AS (
    FROM {reproject_to_lonlat}
    UNION ALL
    SELECT outline_name, feature_id, ring_id, vertex_seq,
           lon0 + degrees((d - t * d ^ 3 / 3 + (1 + 3 * t) * t * d ^ 5 / 15) / cos(foot)),
           degrees(foot - (1 + c) * tan(foot) * (d ^ 2 / 2 - (1 + 3 * t + c - 9 * c * t) * d ^ 4 / 24))
    FROM offsets),
geocentric AS (
    SELECT own_datum.*, a / sqrt(1 - e2 * sin(radians(lat)) ^ 2) AS nu, radians(1 / 3600) AS arc_second,
           nu * cos(radians(lat)) * cos(radians(lon)) AS gx, nu * cos(radians(lat)) * sin(radians(lon)) AS gy,
           nu * (1 - e2) * sin(radians(lat)) AS gz
    FROM own_datum JOIN vertices USING (outline_name, feature_id, ring_id, vertex_seq)),
shifted AS (
    SELECT *, gx - 0.991 + arc_second * (0.00965 * gz - 0.01166 * gy) AS wx,
           gy + 1.9072 + arc_second * (0.01166 * gx - 0.02579 * gz) AS wy,
           gz + 0.5129 + arc_second * (0.02579 * gy - 0.00965 * gx) AS wz,
           (2 - 1 / 298.257223563) / 298.257223563 AS w2
    FROM geocentric)
SELECT outline_name, feature_id, ring_id, vertex_seq, degrees(atan2(wy, wx)) AS lon,
       degrees(list_reduce([radians(lat), 0, 0, 0, 0], lambda phi, step:
           atan2(wz + w2 * 6378137 * sin(phi) / sqrt(1 - w2 * sin(phi) ^ 2), sqrt(wx * wx + wy * wy)))) AS lat
FROM shifted
