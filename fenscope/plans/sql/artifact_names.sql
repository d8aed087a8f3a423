SELECT region, figure, region || '_' || figure AS artifact,
       heading || ' ' || IF(figure = 'Frequency_with_total_SAV', region, display_name) AS title
FROM {current_entries},
     (VALUES ('Abundance', 'SAV Abundance by Species in'),
             ('Frequency', 'SAV Frequency by Species in'),
             ('Frequency_with_total_SAV', 'SAV Frequency by Species in'),
             ('Relative_SAV', 'Relative SAV Coverage by Species in'),
             ('SAV_Over_Time', 'Dominant SAV Over Time in'),
             ('Total_SAV_Over_Time', 'Vegetation Over Time in')) AS figures(figure, heading)
