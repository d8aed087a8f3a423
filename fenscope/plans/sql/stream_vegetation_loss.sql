WITH accepted AS (
    FROM {visited}
    WHERE region IS NOT NULL AND site IS NOT NULL AND visit_ts IS NOT NULL
    QUALIFY coalesce(visit_ts > max(visit_ts) OVER (PARTITION BY region, site ORDER BY received_ts, row_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT row_id, region, site, visit_ts, lag(row_id) OVER history AS previous_row_id,
       lag(total) OVER history AS previous_total
FROM accepted
WINDOW history AS (PARTITION BY region, site ORDER BY visit_ts)
QUALIFY total <= 0 AND previous_total >= 3
