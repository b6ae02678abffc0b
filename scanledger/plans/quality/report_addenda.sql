WITH numbered AS (
    SELECT *,
        coalesce(critical_finding_flag, false) AS critical,
        date_trunc('minute', report_datetime) AS signed,
        row_number() OVER (PARTITION BY order_id ORDER BY report_datetime NULLS LAST, report_id) AS place,
        count(*) OVER (PARTITION BY order_id) AS reports
    FROM unique_reports
)
SELECT order_id, f.reports, f.report_id AS first_report_id, l.report_id AS last_report_id,
    date_diff('minute', f.signed, l.signed) / 60 AS hours_between,
    CASE WHEN l.critical > f.critical THEN 'raised' WHEN l.critical < f.critical THEN 'cleared' ELSE 'none' END
        AS flag_change
FROM numbered f
JOIN numbered l USING (order_id)
WHERE f.place = 1 AND l.place = l.reports AND f.reports > 1
