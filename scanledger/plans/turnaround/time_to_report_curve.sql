WITH waits AS (
    SELECT modality_group, first_report IS NOT NULL AS is_reported,
        date_diff(
            'minute',
            date_trunc('minute', order_datetime),
            date_trunc('minute', coalesce(first_report, TIMESTAMP '2025-12-15 06:00:00'))
        ) AS minutes
    FROM unique_orders
    LEFT JOIN (
        SELECT order_id, min(report_datetime) AS first_report
        FROM imaging_reports
        WHERE report_datetime <= TIMESTAMP '2025-12-15 06:00:00'
        GROUP BY order_id
    ) USING (order_id)
    WHERE order_datetime <= TIMESTAMP '2025-12-15 06:00:00' AND minutes >= 0
), factors AS (
    -- Taking tied reports one at a time, ahead of the open orders of that minute, gives the same product.
    SELECT *, 1 - is_reported::INT / row_number() OVER (PARTITION BY modality_group ORDER BY minutes DESC, is_reported)
        AS factor
    FROM waits
)
SELECT modality_group AS modality, horizon_hrs,
    count(*) FILTER (is_reported AND minutes <= horizon_hrs * 60) AS reported,
    count(*) FILTER (minutes > horizon_hrs * 60) AS at_risk,
    product(if(minutes <= horizon_hrs * 60, factor, 1)) AS share_unreported
FROM (SELECT *, unnest([1, 2, 4, 8, 24, 48, 72, 168]) AS horizon_hrs FROM factors)
GROUP BY ALL
