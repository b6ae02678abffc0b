SELECT report_id, order_id, report_datetime, report_text, patient_id, patient_name, physician_name, location_name
FROM unique_reports
LEFT JOIN unique_orders USING (order_id)
LEFT JOIN patients USING (patient_id)
LEFT JOIN locations USING (location_id)
LEFT JOIN physicians ON physician_id = attending_physician_id
WHERE critical_finding_flag
