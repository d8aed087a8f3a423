WITH versions AS (
    SELECT *, (row_number() OVER by_age)::INT AS version,
           max(coalesce(revised_ts, received_ts)) OVER by_age AS valid_from,
           coalesce(change_kind = 'delete', false) AS deleted
    FROM (FROM site_visits UNION ALL BY NAME SELECT DISTINCT * FROM visit_revisions)
    WINDOW by_age AS (PARTITION BY row_id ORDER BY revised_ts NULLS FIRST, revision_id)),
cells AS (
    -- Values are compared as text, in which the number zero has two spellings.
    SELECT *, IF(value = '-0.0', '0.0', value) AS spelt,
           spelt IS DISTINCT FROM lag(spelt) OVER (PARTITION BY row_id, name ORDER BY version) AS differs
    FROM (SELECT row_id, version,
                 COLUMNS(* EXCLUDE (row_id, version, valid_from, deleted, received_ts, revision_id,
                                    change_kind, revised_ts))::VARCHAR
          FROM versions)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id, version))))),
changes AS (
    SELECT row_id, version, coalesce(string_agg(name, ',' ORDER BY name) FILTER (differs), '') AS names
    FROM cells GROUP BY ALL)
SELECT row_id, version, revision_id,
       CASE WHEN deleted THEN 'delete' WHEN lag(deleted, 1, true) OVER chain THEN 'insert' ELSE 'update' END AS action,
       valid_from, lead(valid_from) OVER chain AS valid_to, IF(action = 'update', names, NULL) AS changed_columns,
       IF(deleted, NULL, region) AS region, IF(deleted, NULL, survey_number) AS survey_number,
       IF(deleted, NULL, site) AS site
FROM versions JOIN changes USING (row_id, version)
WINDOW chain AS (PARTITION BY row_id ORDER BY version)
