SELECT study_id, patient_id, study_date,
    lag(study_id) OVER history AS previous_study_id,
    (study_date - lag(study_date) OVER history)::INT AS time_since_last
FROM dated_studies
WINDOW history AS (PARTITION BY patient_id ORDER BY study_date, study_id)
