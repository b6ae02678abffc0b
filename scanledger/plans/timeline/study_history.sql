SELECT study_id, patient_id, modality, study_date, quality_score, report_title, impression,
    (study_date - lag(study_date) OVER history)::INT AS time_since_last
FROM typed_studies
LEFT JOIN report_texts USING (study_id)
WHERE quality_score >= 80
WINDOW history AS (PARTITION BY patient_id ORDER BY study_date NULLS FIRST, study_id)
