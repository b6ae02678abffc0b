SELECT patient_id, row_number() OVER history AS event_no, event_type, record_id, event_date,
    (event_date - lag(event_date) OVER history)::INT AS days_since_previous
FROM (
    SELECT patient_id, 1, 'order', order_id::VARCHAR, order_datetime::DATE FROM unique_orders
    UNION ALL
    SELECT patient_id, 2, 'study', study_id, study_date FROM dated_studies
    UNION ALL
    SELECT patient_id, 3, 'report', report_id::VARCHAR, report_datetime::DATE FROM unique_pairs
) AS patient_events (patient_id, type_no, event_type, record_id, event_date)
WHERE event_date IS NOT NULL
WINDOW history AS (PARTITION BY patient_id ORDER BY event_date, type_no, record_id)
