-- Rows of sites that were reached, with their UTC date, scores as a list and total cover.
SELECT *, CAST(make_timestamp(epoch_us(visit_ts)) AS DATE) AS visit_date,
       [chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton,
        vallisneria, utricularia] AS scores,
       coalesce(list_sum(scores), 0) AS total
FROM site_visits
WHERE sav_status IS NULL OR NOT contains(lower(sav_status), 'not visited')
