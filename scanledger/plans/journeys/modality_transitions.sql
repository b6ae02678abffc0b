SELECT from_modality, modality_group AS to_modality,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_modality) AS share,
    avg(gap) AS avg_gap_days,
    median(gap) AS median_gap_days
FROM (
    SELECT modality_group, lag(modality_group) OVER history AS from_modality,
        study_date - lag(study_date) OVER history AS gap
    FROM dated_studies
    WINDOW history AS (PARTITION BY patient_id ORDER BY study_date, study_id)
)
WHERE from_modality IS NOT NULL
GROUP BY 1, 2
