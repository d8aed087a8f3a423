SELECT region, survey_number, count(*) AS n_distinct,
       count(*) FILTER (chara + ceratophyllum + hydrilla + najas_guadalupensis + najas_marina
                        + potamogeton + vallisneria + utricularia > 0) AS n_vegetated,
       n_vegetated / n_distinct AS presence_frequency
FROM {distinct_visits}
WHERE region IS NOT NULL
GROUP BY region, survey_number
