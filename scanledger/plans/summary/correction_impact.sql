WITH versions AS (
    SELECT -1 AS sign, * FROM imaging_orders SEMI JOIN latest_changes USING (order_id)
    UNION ALL BY NAME
    SELECT 1 AS sign, * FROM latest_changes WHERE change_type <> 'DELETE'
)
SELECT as_of, coalesce(modality_group, 'OTHER') AS modality, location_id, attending_physician_id,
    sum(sign)::BIGINT AS studies_change,
    sum(if(critical_finding_flag, sign, 0))::BIGINT AS critical_change,
    sum(sign * date_diff('minute', date_trunc('minute', order_datetime), date_trunc('minute', report_datetime))) / 60
        AS total_hours_change
FROM weekly_reports
JOIN versions USING (order_id)
LEFT JOIN modality_spellings ON spelling = versions.modality
WHERE order_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING studies_change <> 0 OR critical_change <> 0 OR total_hours_change <> 0
