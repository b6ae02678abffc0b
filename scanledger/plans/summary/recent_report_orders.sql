SELECT * EXCLUDE (received_at, modality_group, minutes, hours)
FROM all_pairs
WHERE report_datetime BETWEEN TIMESTAMP '2025-12-08 06:00:00' AND TIMESTAMP '2025-12-15 06:00:00'
