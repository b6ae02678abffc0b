SELECT if(expired, 'monthly', 'archive') AS stored_in,
    if(expired, date_trunc('month', as_of), as_of)::DATE AS period_date,
    modality_group AS modality, location_id, attending_physician_id,
    count(*) AS total_studies,
    avg(date_diff('minute', date_trunc('minute', order_datetime), date_trunc('minute', report_datetime))) / 60
        AS avg_turnaround_hrs,
    count(*) FILTER (critical_finding_flag) AS critical_findings
FROM (SELECT *, as_of < TIMESTAMP '2025-12-15 06:00:00' - INTERVAL 91 DAY AS expired FROM weekly_reports)
JOIN typed_orders USING (order_id)
WHERE order_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
