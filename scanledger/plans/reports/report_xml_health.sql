SELECT month_start, verdict, count(*) AS studies, count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM (
    SELECT DISTINCT s.study_id, date_trunc('month', received_at)::DATE AS month_start,
        CASE
            WHEN report_xml IS NULL OR report_xml = '' THEN 'missing'
            WHEN t.study_id IS NULL THEN 'malformed'
            WHEN report_title IS NULL AND impression IS NULL THEN 'no_fields'
            WHEN impression IS NULL THEN 'title_only'
            WHEN report_title IS NULL THEN 'impression_only'
            ELSE 'complete'
        END AS verdict
    FROM imaging_studies s
    LEFT JOIN report_texts t ON t.study_id = s.study_id
)
GROUP BY 1, 2
