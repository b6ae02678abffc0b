SELECT patient_id, patient_name, dob, gender,
    max(study_date) FILTER (modality_group = 'CT') AS last_ct,
    max(study_date) FILTER (modality_group = 'MRI') AS last_mri,
    max(study_date) FILTER (modality_group = 'XRAY') AS last_xray,
    max(study_date) FILTER (modality_group = 'US') AS last_us,
    max(study_date) FILTER (modality_group = 'OTHER') AS last_other,
    count(*) AS total_studies
FROM typed_studies
JOIN typed_patients USING (patient_id)
WHERE quality_score >= 0
GROUP BY ALL
