SELECT patient_id, modality_group AS modality, study_id, study_date, report_title, impression
FROM dated_studies
JOIN report_texts USING (study_id)
WHERE impression <> ''
QUALIFY row_number() OVER (PARTITION BY patient_id, modality_group ORDER BY study_date DESC, study_id DESC) = 1
