SELECT study_id, patient_id, modality, study_date, quality_score FROM typed_studies WHERE quality_score >= 80
