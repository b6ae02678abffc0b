SELECT location_id, date_trunc('week', received_at)::DATE AS week_start,
    count(*) AS reports,
    count(*) FILTER (report_datetime IS NULL) AS missing_report_time,
    count(*) FILTER (report_datetime IS NOT NULL AND order_datetime IS NULL) AS missing_order_time,
    (missing_report_time + missing_order_time) / reports AS reject_rate,
    count(*) FILTER (report_datetime < order_datetime) AS report_before_order,
    count(*) FILTER (critical_finding_flag IS NULL) AS missing_flag,
    count(*) FILTER (attending_physician_id NOT IN (SELECT physician_id FROM physicians)) AS unknown_physician
FROM unique_pairs
GROUP BY 1, 2
