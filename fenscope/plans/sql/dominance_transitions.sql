SELECT region, state AS from_state, next_state AS to_state, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY region, state) AS probability
FROM {site_states}
WHERE next_state IS NOT NULL
GROUP BY region, state, next_state
