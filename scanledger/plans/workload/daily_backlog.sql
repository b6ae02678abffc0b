WITH waits AS (
    SELECT order_id, location_id, order_datetime, min(report_datetime) AS first_report
    FROM imaging_orders
    LEFT JOIN imaging_reports USING (order_id)
    WHERE order_datetime IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING first_report IS NULL OR first_report > order_datetime
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY location_id ORDER BY instant) AS still_open
    FROM (
        SELECT location_id, order_datetime AS instant, 1 AS change FROM waits
        UNION ALL
        SELECT location_id, first_report, -1 FROM waits WHERE first_report IS NOT NULL
    )
)
SELECT location_id, instant::DATE AS backlog_date,
    count(*) FILTER (change = 1) AS opened,
    count(*) FILTER (change = -1) AS closed,
    arg_max(still_open, instant)::BIGINT AS open_at_end,
    greatest(max(still_open), open_at_end - opened + closed)::BIGINT AS peak_open
FROM levels
GROUP BY 1, 2
