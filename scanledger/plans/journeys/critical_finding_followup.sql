SELECT report_id, report_datetime, p.patient_id, physician_name, n.order_id AS next_order_id,
    date_diff('minute', date_trunc('minute', report_datetime), date_trunc('minute', n.order_datetime)) / 60
        AS hours_to_next_order
FROM unique_pairs p
LEFT JOIN physicians ON physician_id = p.attending_physician_id
LEFT JOIN unique_orders n
    ON n.patient_id = p.patient_id AND n.order_id <> p.order_id AND n.order_datetime > report_datetime
WHERE critical_finding_flag AND report_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY n.order_datetime, n.order_id) = 1
