-- Each step is its own job's definition, with the step before it standing in for the sheet.
WITH revised AS MATERIALIZED (
    SELECT * EXCLUDE (revision_id, change_kind, revised_ts)
    FROM (FROM site_visits UNION ALL BY NAME FROM visit_revisions)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_ts DESC NULLS LAST, revision_id DESC) = 1
        AND change_kind IS DISTINCT FROM 'delete'),
spellings AS (
    WITH site_visits AS (FROM revised)
    SELECT name AS region, min(candidate) AS listed FROM {match_misspelt_names}
    WHERE kind = 'region' AND distance = 0 GROUP BY name HAVING count(*) = 1),
renamed AS MATERIALIZED (
    SELECT r.* REPLACE (coalesce(listed, region) AS region) FROM revised r LEFT JOIN spellings USING (region)),
numbers AS (
    WITH site_visits AS (FROM renamed)
    SELECT row_id, proposed_number FROM {repair_survey_numbers} WHERE NOT clash),
renumbered AS MATERIALIZED (
    SELECT r.* REPLACE (coalesce(proposed_number, survey_number) AS survey_number)
    FROM renamed r LEFT JOIN numbers USING (row_id)),
faulty AS (
    WITH site_visits AS (FROM renumbered)
    SELECT row_id FROM {validate_visits} WHERE rule_name <> 'no_position'),
linked AS (
    WITH site_visits AS (FROM renumbered ANTI JOIN faulty USING (row_id))
    SELECT row_id, visit_id FROM {link_reentered_visits})
SELECT row_id,
       CASE WHEN n.row_id IS NULL THEN 'deleted'
            WHEN contains(lower(n.sav_status), 'not visited') THEN 'unvisited'
            WHEN visit_id IS NULL THEN 'quarantined'
            WHEN visit_id = row_id THEN 'kept' ELSE 'reentered' END AS outcome,
       visit_id AS kept_row_id, n.region, n.survey_number,
       n.region IS DISTINCT FROM o.region OR n.survey_number IS DISTINCT FROM o.survey_number AS mended
FROM (SELECT row_id FROM site_visits UNION SELECT row_id FROM visit_revisions)
LEFT JOIN revised o USING (row_id) LEFT JOIN renumbered n USING (row_id) LEFT JOIN linked USING (row_id)
