WITH surveys AS (FROM {survey_statistics} WHERE survey_number IS NOT NULL AND survey_date IS NOT NULL)
SELECT a.region, a.species, count(DISTINCT a.survey_number) AS n_surveys,
       coalesce(sum(sign(b.n_present * a.n_visits - a.n_present * b.n_visits)), 0)::BIGINT AS trend_sign_sum,
       median((b.frequency - a.frequency) / ((b.survey_date - a.survey_date) / 365.25)) AS slope_per_year
FROM surveys a
LEFT JOIN surveys b ON a.region = b.region AND a.species = b.species AND a.survey_date < b.survey_date
GROUP BY a.region, a.species
HAVING n_surveys >= 4
