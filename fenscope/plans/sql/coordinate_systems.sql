-- The kind and the parameters of each feature's coordinate system.
WITH parsed AS (
    SELECT *, map(regexp_extract_all(crs_wkt, 'PARAMETER\["(\w+)"', 1),
                  regexp_extract_all(crs_wkt, 'PARAMETER\["\w+",([^\]]+)', 1)::DOUBLE[]) AS p,
           string_split(regexp_extract(crs_wkt, 'SPHEROID\["[^"]*",([^\]]+)', 1), ',') AS spheroid
    FROM boundary_features)
SELECT outline_name, feature_id,
       CASE WHEN crs_wkt LIKE 'GEOGCS%' THEN 'geographic'
            WHEN crs_wkt IS NULL OR crs_wkt LIKE 'PROJCS%PROJECTION["Transverse_Mercator"]%'
            THEN 'transverse_mercator' END AS crs_kind,
       coalesce(TRY_CAST(spheroid[1] AS DOUBLE), 6378137) AS a,
       1 / coalesce(TRY_CAST(spheroid[2] AS DOUBLE), 298.257222101) AS f,
       coalesce(regexp_extract_all(crs_wkt, 'UNIT\["[^"]*",([^\]]+)', 1)[-1]::DOUBLE, 0.3048006096012192) AS unit,
       coalesce(p['False_Easting'], 656166.6666666665) AS x0, coalesce(p['False_Northing'], 0) AS y0,
       coalesce(p['Central_Meridian'], -81) AS lon0, coalesce(p['Scale_Factor'], 0.9999411764705882) AS k0,
       radians(coalesce(p['Latitude_Of_Origin'], 24.33333333333333)) AS phi0
FROM parsed
