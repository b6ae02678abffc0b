SELECT modality_group AS modality, quality_score // 10 * 10 AS score_band,
    count(*) AS studies,
    count(*) FILTER (days_to_next <= 2) AS retaken,
    retaken / studies AS retake_rate
FROM (
    SELECT *, lead(study_date) OVER history - study_date AS days_to_next
    FROM dated_studies
    WINDOW history AS (PARTITION BY patient_id, modality_group ORDER BY study_date, study_id)
)
WHERE quality_score BETWEEN 0 AND 100
GROUP BY 1, 2
