SELECT location_id, as_of,
    count(*) AS total_studies,
    count(DISTINCT order_id) AS orders_reported,
    count(DISTINCT report_id) - orders_reported AS addenda,
    total_studies - count(DISTINCT report_id) AS redelivered,
    total_studies / orders_reported - 1 AS overcount
FROM weekly_reports
JOIN imaging_orders USING (order_id)
WHERE order_datetime IS NOT NULL
GROUP BY 1, 2
