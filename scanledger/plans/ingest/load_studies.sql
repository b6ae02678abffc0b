SELECT study_id, patient_id, modality, study_date, quality_score,
    CASE
        WHEN modality IS NULL THEN 'modality'
        WHEN study_date IS NULL THEN 'study_date'
        WHEN quality_score IS NULL THEN 'quality_score'
        WHEN report_xml IS NULL THEN 'report_xml'
    END AS failed_column
FROM typed_studies
