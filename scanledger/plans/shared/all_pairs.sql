-- Every report row with every row of its order. Minutes and hours are null unless both times are there.
SELECT *,
    date_diff('minute', date_trunc('minute', order_datetime), date_trunc('minute', report_datetime)) AS minutes,
    minutes / 60 AS hours,
    CASE
        WHEN report_datetime IS NULL THEN 'Missing Report Time'
        WHEN order_datetime IS NULL THEN 'Missing Order Time'
    END AS data_quality_issue
FROM imaging_reports
JOIN typed_orders USING (order_id)
