SELECT order_id, patient_id, modality_group AS modality, location_id, location_name,
    date_diff('minute', date_trunc('minute', order_datetime), TIMESTAMP '2025-12-15 06:00:00') / 60 AS age_hrs,
    row_number() OVER (PARTITION BY location_id ORDER BY order_datetime, order_id) AS queue_position
FROM unique_orders
LEFT JOIN locations USING (location_id)
WHERE order_datetime <= TIMESTAMP '2025-12-15 06:00:00'
    AND order_id NOT IN (SELECT order_id FROM imaging_reports WHERE report_datetime <= TIMESTAMP '2025-12-15 06:00:00')
