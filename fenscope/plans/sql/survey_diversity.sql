WITH shares AS (
    SELECT region, survey_number, avg(IF(cover > 0, 1, 0)) AS rate, sum(IF(cover > 0, cover, 0)) AS amount,
           amount / nullif(sum(amount) OVER (PARTITION BY region, survey_number), 0) AS p
    FROM {observations}
    WHERE region IS NOT NULL AND survey_number IS NOT NULL
    GROUP BY region, survey_number, species)
SELECT region, survey_number, (count(*) FILTER (amount > 0))::INT AS richness, sum(rate) AS mean_visit_richness,
       sum(-p * ln(nullif(p, 0))) AS shannon, 1 - sum(p * p) AS simpson
FROM shares
GROUP BY ALL
