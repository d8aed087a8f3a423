-- Krüger's series, with the conformal latitude converted in closed form and by Newton's method.
WITH systems AS (
    SELECT *, f / (2 - f) AS n, sqrt(f * (2 - f)) AS e,
           k0 * a / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) / unit AS radius,
           atan(sinh(asinh(tan(phi0)) - e * atanh(e * sin(phi0)))) AS chi0,
           [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180,
            13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440,
            61 * n ^ 3 / 240 - 103 * n ^ 4 / 140, 49561 * n ^ 4 / 161280] AS alpha,
           [n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360,
            n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440,
            17 * n ^ 3 / 480 - 37 * n ^ 4 / 840, 4397 * n ^ 4 / 161280] AS beta
    FROM {coordinate_systems}
    WHERE crs_kind IS NOT NULL),
grid AS (
    SELECT *, (x - x0) / radius AS eta,
           (y - y0) / radius + chi0 + list_sum([alpha[j] * sin(2 * j * chi0) FOR j IN range(1, 5)]) AS xi
    FROM {outline_vertices} JOIN systems USING (outline_name, feature_id)),
sphere AS (
    SELECT *, xi - list_sum([beta[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 5)]) AS north,
           eta - list_sum([beta[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 5)]) AS east
    FROM grid),
isometric AS (
    SELECT *, atanh(sin(north) / cosh(east)) AS psi,
           psi + e * atanh(e * tanh(psi + e * atanh(e * tanh(psi)))) AS guess
    FROM sphere)
SELECT outline_name, feature_id, ring_id, vertex_seq,
       IF(crs_kind = 'geographic', x, lon0 + degrees(atan2(sinh(east), cos(north)))) AS lon,
       IF(crs_kind = 'geographic', y, degrees(atan(sinh(guess + (psi + e * atanh(e * tanh(guess)) - guess)
           * (1 - (e * tanh(guess)) ^ 2) / (1 - e ^ 2))))) AS lat
FROM isometric
