WITH old AS (FROM {survey_statistics}),
revised AS (FROM {merge_visit_revisions}),
new AS (WITH site_visits AS (FROM revised) FROM {survey_statistics})
SELECT coalesce(old.region, new.region) AS region,
       coalesce(old.survey_number, new.survey_number) AS survey_number,
       coalesce(old.species, new.species) AS species,
       coalesce(old.n_visits, 0) AS old_visits, coalesce(new.n_visits, 0) AS new_visits,
       coalesce(old.n_present, 0) AS old_present, coalesce(new.n_present, 0) AS new_present,
       coalesce(old.abundance, 0) AS old_abundance, coalesce(new.abundance, 0) AS new_abundance
FROM old FULL JOIN new ON old.region = new.region AND old.species = new.species
    AND old.survey_number IS NOT DISTINCT FROM new.survey_number
WHERE old_visits <> new_visits OR old_present <> new_present OR old_abundance <> new_abundance
