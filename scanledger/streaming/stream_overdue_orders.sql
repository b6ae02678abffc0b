SELECT order_id, patient_id, location_id, attending_physician_id, order_datetime,
    order_datetime + INTERVAL 24 HOUR AS deadline,
    late_report_at
FROM unique_orders
LEFT JOIN (SELECT order_id, min(report_datetime) AS late_report_at FROM imaging_reports GROUP BY 1) USING (order_id)
WHERE deadline < (SELECT max(report_datetime) FROM imaging_reports)
    AND (late_report_at IS NULL OR late_report_at > deadline)
