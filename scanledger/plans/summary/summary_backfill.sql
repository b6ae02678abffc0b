SELECT as_of, modality_group AS modality, p.location_id, attending_physician_id, location_name, physician_name,
    count(*) AS total_studies,
    avg(hours) AS avg_turnaround_hrs,
    count(*) FILTER (critical_finding_flag) AS critical_findings
FROM (SELECT *, report_datetime::DATE + unnest(range(9))::INT + INTERVAL 6 HOUR AS as_of FROM all_pairs) p
LEFT JOIN locations l ON l.location_id = p.location_id
LEFT JOIN physicians ON physician_id = attending_physician_id
WHERE minutes IS NOT NULL AND report_datetime BETWEEN as_of - INTERVAL 7 DAY AND as_of
GROUP BY ALL
