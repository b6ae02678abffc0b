SELECT report_id, order_id, report_datetime, order_datetime, critical_finding_flag, modality, location_id,
    attending_physician_id, data_quality_issue
FROM all_pairs
WHERE data_quality_issue IS NOT NULL
