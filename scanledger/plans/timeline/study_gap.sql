SELECT *, (study_date - previous_date)::INT AS time_since_last
FROM (
    SELECT study_id, patient_id, study_date,
        lag(study_date) OVER (PARTITION BY patient_id ORDER BY study_date NULLS FIRST, study_id) AS previous_date
    FROM typed_studies
)
