SELECT window_start, modality_group AS modality, location_id, location_name,
    count(*) AS total_studies,
    avg(hours) AS avg_turnaround_hrs,
    count(*) FILTER (critical_finding_flag) AS critical_findings
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, report_datetime) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM turnarounds
)
LEFT JOIN locations USING (location_id)
GROUP BY ALL
