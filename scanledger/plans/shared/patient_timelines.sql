-- The timeline at minimum quality 0.
SELECT patient_id, patient_name, dob, gender,
    max(study_date) FILTER (modality = 'CT') AS last_ct,
    max(study_date) FILTER (modality = 'MRI') AS last_mri,
    max(study_date) FILTER (modality = 'XRAY') AS last_xray,
    count(*) AS total_studies
FROM typed_studies
JOIN typed_patients USING (patient_id)
WHERE quality_score >= 0
GROUP BY ALL
