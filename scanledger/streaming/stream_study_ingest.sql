SELECT DISTINCT study_id, patient_id, modality, study_date, quality_score, report_title, impression,
    if(study_date IS NULL, 'quarantine', 'accepted') AS stored_in
FROM typed_studies
LEFT JOIN report_texts USING (study_id)
