SELECT reading, modality,
    count(*) AS summary_rows,
    sum(total_studies)::BIGINT AS total_studies,
    sum(critical_findings)::BIGINT AS critical_findings
FROM (VALUES
    ('after_stop', TIMESTAMP '2025-12-08 06:00:00'),
    ('after_restart', TIMESTAMP '2025-12-15 06:00:00'),
    ('archive', TIMESTAMP '2025-12-08 06:00:00')
) AS readings (reading, as_of)
JOIN weekly_summaries USING (as_of)
GROUP BY reading, modality
