SELECT * EXCLUDE (received_at, modality_group, minutes, hours, data_quality_issue),
    hours AS turnaround_hrs,
    modality_group AS normalized_modality
FROM all_pairs
WHERE report_datetime BETWEEN TIMESTAMP '2025-12-08 06:00:00' AND TIMESTAMP '2025-12-15 06:00:00'
    AND data_quality_issue IS NULL
