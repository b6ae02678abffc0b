WITH RECURSIVE days AS (
    SELECT DISTINCT patient_id, modality_group, study_date FROM dated_studies
), walks AS (
    SELECT patient_id, modality_group AS pathway, 1 AS pathway_length, min(study_date) AS reached_on
    FROM days
    GROUP BY 1, 2
    UNION ALL
    SELECT w.patient_id, pathway || '>' || modality_group, pathway_length + 1, min(study_date)
    FROM walks w
    JOIN days d ON d.patient_id = w.patient_id AND study_date > reached_on
    WHERE pathway_length < 5
    GROUP BY 1, 2, 3
)
SELECT pathway, pathway_length, count(*) AS patients,
    count(*) / (SELECT count(DISTINCT patient_id) FROM days) AS support
FROM walks
WHERE pathway_length >= 2
GROUP BY 1, 2
HAVING count(*) * 100 >= (SELECT count(DISTINCT patient_id) FROM days)
