WITH scored AS (
    SELECT crew, total_sav, ceil(list_sum([least(greatest(s, 0), 3) FOR s IN scores])) AS cover_class
    FROM {visited}
    WHERE crew IS NOT NULL AND total_sav BETWEEN 0 AND 3),
peers AS (
    SELECT own.crew, cover_class, avg(total_sav) AS peer
    FROM (SELECT DISTINCT crew, cover_class FROM scored) own JOIN scored USING (cover_class)
    WHERE scored.crew <> own.crew
    GROUP BY ALL)
SELECT crew, count(*) AS n_compared, avg(total_sav) AS mean_score, avg(peer) AS peer_score,
       avg(total_sav - peer) AS bias
FROM scored JOIN peers USING (crew, cover_class)
GROUP BY crew
