SELECT row_id, revision_id, * EXCLUDE (row_id, revision_id, change_kind, revised_ts, received_ts, valid_from)
FROM (SELECT *, max(coalesce(revised_ts, received_ts))
                OVER (PARTITION BY row_id ORDER BY revised_ts NULLS FIRST, revision_id) AS valid_from
      FROM (FROM site_visits UNION ALL BY NAME FROM visit_revisions))
WHERE make_timestamp(epoch_us(valid_from)) <= TIMESTAMP '2024-01-01'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_ts DESC NULLS LAST, revision_id DESC) = 1
    AND change_kind IS DISTINCT FROM 'delete'
