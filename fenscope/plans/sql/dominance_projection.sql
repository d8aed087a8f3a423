WITH RECURSIVE observed AS (FROM {dominance_transitions}),
now AS (
    SELECT region, states.state, avg((s.state = states.state)::INT) AS share
    FROM {site_states} s, (SELECT species AS state FROM {species} UNION ALL SELECT 'BARE') states
    WHERE next_state IS NULL
    GROUP BY ALL),
chain AS (
    SELECT region, from_state, to_state, probability FROM observed
    UNION ALL
    SELECT region, state, state, 1 FROM now ANTI JOIN observed o ON now.region = o.region AND state = from_state),
mix AS (
    SELECT *, 0 AS step FROM now
    UNION ALL
    SELECT mix.region, to_state, sum(share * probability), step + 1
    FROM mix JOIN chain ON mix.region = chain.region AND state = from_state
    WHERE step < 20
    GROUP BY ALL)
SELECT region, state, now.share AS current_share, coalesce(ahead.share, 0) AS projected_share
FROM now LEFT JOIN (FROM mix WHERE step = 20) ahead USING (region, state)
