WITH covers AS (SELECT region, site, survey_number, max(total) AS cover FROM {site_observations} GROUP BY ALL),
sites AS (
    SELECT region, site, last(survey_number ORDER BY cover, survey_number) AS peak_survey,
           max(cover) AS peak_cover, max(survey_number) AS latest_survey,
           arg_max(cover, survey_number) AS latest_cover, peak_cover - latest_cover AS cover_lost
    FROM covers
    GROUP BY region, site)
SELECT region, site, row_number() OVER (PARTITION BY region ORDER BY cover_lost DESC, site)::INT AS loss_rank,
       peak_survey, peak_cover, latest_survey, latest_cover, cover_lost
FROM sites
WHERE cover_lost > 0
QUALIFY loss_rank <= 10
