SELECT patient_id,
    max(study_date) FILTER (modality = 'CT') AS last_ct,
    max(study_date) FILTER (modality = 'MRI') AS last_mri,
    max(study_date) FILTER (modality = 'XRAY') AS last_xray,
    count(*) AS total_studies
FROM typed_studies
WHERE quality_score >= 0
GROUP BY patient_id
