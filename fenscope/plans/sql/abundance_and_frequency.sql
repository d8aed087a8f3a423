SELECT s.*, p.presence_frequency
FROM {survey_statistics} s
JOIN {presence_frequency} p ON s.region = p.region AND s.survey_number IS NOT DISTINCT FROM p.survey_number
