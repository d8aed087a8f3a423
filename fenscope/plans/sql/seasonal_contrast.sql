WITH seasons AS (
    SELECT region, water_year, season, species, avg(present::INT) AS frequency FROM {observations} GROUP BY ALL)
SELECT region, species, count(*) AS n_years, avg(wet.frequency) AS wet_frequency,
       avg(dry.frequency) AS dry_frequency, wet_frequency - dry_frequency AS wet_minus_dry,
       stddev_samp(wet.frequency - dry.frequency) / sqrt(n_years) AS standard_error
FROM seasons wet JOIN seasons dry USING (region, water_year, species)
WHERE wet.season = 'Wet' AND dry.season = 'Dry'
GROUP BY region, species
