WITH retried AS (
    SELECT report_id, order_id, change_id, report_datetime,
        CASE WHEN change_type = 'DELETE' THEN 'dropped' WHEN c.order_datetime IS NULL THEN 'held' ELSE 'released' END
            AS outcome,
        CASE WHEN outcome = 'released' THEN c.order_datetime END AS corrected_time
    FROM unique_pairs p
    LEFT JOIN latest_changes c USING (order_id)
    WHERE data_quality_issue = 'Missing Order Time'
)
SELECT report_id, order_id, change_id, outcome, corrected_time AS order_datetime,
    date_diff('minute', date_trunc('minute', corrected_time), date_trunc('minute', report_datetime)) / 60
        AS turnaround_hrs
FROM retried
