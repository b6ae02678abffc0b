SELECT if(as_of = TIMESTAMP '2025-12-15 06:00:00' AND revision = 2, 'current', 'archive') AS stored_in,
    as_of, revision, modality_group AS modality, location_name, physician_name,
    count(*) AS total_studies,
    avg(hours) AS avg_turnaround_hrs,
    count(*) FILTER (critical_finding_flag) AS critical_findings
FROM (VALUES (TIMESTAMP '2025-12-08 06:00:00'), (TIMESTAMP '2025-12-15 06:00:00')) AS runs (as_of)
JOIN all_pairs p ON report_datetime BETWEEN as_of - INTERVAL 7 DAY AND as_of
JOIN (VALUES (1), (2)) AS revisions (revision) ON revision = 2 OR received_at <= as_of
LEFT JOIN locations l ON l.location_id = p.location_id
LEFT JOIN physicians ON physician_id = attending_physician_id
WHERE minutes IS NOT NULL
GROUP BY as_of, revision, modality_group, p.location_id, attending_physician_id, location_name, physician_name
