SELECT report_datetime::DATE AS report_date,
    count(*) AS row_count,
    count(DISTINCT report_id) AS distinct_reports,
    count(*) FILTER (critical_finding_flag) AS critical_rows,
    coalesce(sum(length(report_text)), 0)::BIGINT AS text_chars,
    max(received_at) AS last_received_at
FROM imaging_reports
GROUP BY 1
