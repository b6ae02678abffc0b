SELECT DISTINCT patient_id, study_date,
    count(*) OVER (history RANGE CURRENT ROW) AS ct_that_day,
    count(*) OVER (history RANGE INTERVAL 89 DAY PRECEDING) AS ct_90_days,
    count(*) OVER (history RANGE INTERVAL 364 DAY PRECEDING) AS ct_365_days,
    count(*) OVER history AS ct_to_date
FROM dated_studies
WHERE modality = 'CT'
WINDOW history AS (PARTITION BY patient_id ORDER BY study_date)
