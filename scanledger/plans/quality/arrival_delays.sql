WITH delays AS (
    SELECT 'imaging_studies' AS source_table, received_at, (received_at::DATE - study_date)::INT AS days
    FROM dated_studies
    UNION ALL
    SELECT 'imaging_reports', received_at, (received_at::DATE - report_datetime::DATE)::INT
    FROM unique_reports
    WHERE report_datetime IS NOT NULL
)
SELECT source_table, date_trunc('month', received_at)::DATE AS month_start,
    count(*) AS arrivals,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS p50_days,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days,
    list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_days,
    max(days) AS max_days
FROM delays
GROUP BY 1, 2
