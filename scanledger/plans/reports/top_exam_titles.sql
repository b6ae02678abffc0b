SELECT modality, (row_number() OVER (PARTITION BY modality ORDER BY studies DESC, title))::INT AS title_rank,
    title AS report_title, studies, patients, avg_quality
FROM (
    SELECT modality_group AS modality, lower(trim(report_title, ' ')) AS title,
        count(*) AS studies,
        count(DISTINCT patient_id) AS patients,
        avg(quality_score) FILTER (quality_score BETWEEN 0 AND 100) AS avg_quality
    FROM (SELECT DISTINCT * FROM typed_studies)
    JOIN report_texts USING (study_id)
    WHERE title <> ''
    GROUP BY 1, 2
)
QUALIFY title_rank <= 10
