WITH marked AS (
    SELECT *,
        coalesce(study_date - lag(study_date) OVER (PARTITION BY patient_id ORDER BY study_date) > 30, true) AS begins
    FROM dated_studies
)
SELECT patient_id, episode_no,
    min(study_date) AS first_date,
    max(study_date) AS last_date,
    count(*) AS studies,
    string_agg(DISTINCT modality_group, ',' ORDER BY modality_group) AS modalities
FROM (SELECT *, (sum(begins::INT) OVER (PARTITION BY patient_id ORDER BY study_date))::INT AS episode_no FROM marked)
GROUP BY ALL
