SELECT threshold::INT AS min_quality,
    count(patient_id) AS total_studies,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) FILTER (modality = 'CT') AS ct_patients,
    count(DISTINCT patient_id) FILTER (modality = 'MRI') AS mri_patients,
    count(DISTINCT patient_id) FILTER (modality = 'XRAY') AS xray_patients
FROM generate_series(0, 100, 10) AS thresholds (threshold)
LEFT JOIN (FROM imaging_studies SEMI JOIN patients USING (patient_id)) ON quality_score >= threshold
GROUP BY threshold
