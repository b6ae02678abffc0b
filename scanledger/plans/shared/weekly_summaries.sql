-- The summaries of the three weekly runs of the standard reporting period.
SELECT as_of, modality_group AS modality, p.location_id, attending_physician_id, location_name, physician_name,
    count(*) AS total_studies,
    avg(hours) AS avg_turnaround_hrs,
    count(*) FILTER (critical_finding_flag) AS critical_findings
FROM generate_series(TIMESTAMP '2025-12-01 06:00:00', TIMESTAMP '2025-12-15 06:00:00', INTERVAL 7 DAY) AS runs (as_of)
JOIN all_pairs p ON report_datetime BETWEEN as_of - INTERVAL 7 DAY AND as_of
LEFT JOIN locations l ON l.location_id = p.location_id
LEFT JOIN physicians ON physician_id = attending_physician_id
WHERE minutes IS NOT NULL
GROUP BY ALL
