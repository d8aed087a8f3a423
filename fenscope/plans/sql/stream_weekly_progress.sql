SELECT s.region, date_trunc('week', make_timestamp(epoch_us(s.visit_ts)))::DATE AS week_start,
       count(*) AS n_rows, count(*) FILTER (total IS NULL) AS n_skipped, count(*) FILTER (total > 0) AS n_vegetated
FROM site_visits s LEFT JOIN {visited} USING (row_id)
WHERE s.region IS NOT NULL AND epoch_us(s.received_ts) - epoch_us(s.visit_ts) BETWEEN 0 AND 720 * 3600e6
GROUP BY ALL
