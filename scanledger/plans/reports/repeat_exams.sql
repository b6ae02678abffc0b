WITH titled AS (
    SELECT study_id, patient_id, study_date, lower(trim(report_title, ' ')) AS title
    FROM dated_studies
    JOIN report_texts USING (study_id)
    WHERE title <> ''
)
SELECT s.study_id, patient_id, s.study_date, title AS report_title,
    count(*) AS earlier_studies,
    arg_max(e.study_id, (e.study_date, e.study_id)) AS previous_study_id,
    min(s.study_date - e.study_date)::INT AS days_apart
FROM titled s
JOIN titled e USING (patient_id, title)
WHERE s.study_date - e.study_date BETWEEN 1 AND 30
GROUP BY ALL
