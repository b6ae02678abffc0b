SELECT coalesce(survivor, s.patient_id) AS patient_id, patient_name,
    count(DISTINCT s.patient_id) AS source_ids,
    max(study_date) FILTER (modality = 'CT') AS last_ct,
    max(study_date) FILTER (modality = 'MRI') AS last_mri,
    max(study_date) FILTER (modality = 'XRAY') AS last_xray,
    count(*) AS total_studies
FROM typed_studies s
LEFT JOIN survivors v ON v.patient_id = s.patient_id
LEFT JOIN patients p ON p.patient_id = coalesce(survivor, s.patient_id)
WHERE quality_score >= 0
GROUP BY 1, 2
