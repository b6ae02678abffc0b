WITH advised AS (
    SELECT study_id, patient_id, study_date,
        regexp_extract(lower(impression), 'recheck in (\d\d?) (week|month)', ['amount', 'unit']) AS advice,
        study_date + try_cast(advice['amount'] AS INT) * if(advice['unit'] = 'week', 7, 30) AS due_date
    FROM dated_studies
    JOIN report_texts USING (study_id)
)
SELECT a.study_id, a.patient_id, a.study_date, due_date,
    min(f.study_date) AS followup_date,
    CASE
        WHEN followup_date IS NOT NULL THEN 'met'
        WHEN due_date + 14 > DATE '2025-12-31' THEN 'pending'
        ELSE 'missed'
    END AS outcome
FROM advised a
LEFT JOIN dated_studies f
    ON f.patient_id = a.patient_id AND f.study_date > a.study_date
    AND f.study_date BETWEEN due_date - 14 AND due_date + 14
WHERE due_date IS NOT NULL
GROUP BY 1, 2, 3, 4
