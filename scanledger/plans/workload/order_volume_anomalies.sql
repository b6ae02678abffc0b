WITH daily AS (
    SELECT location_id, order_datetime::DATE AS order_date, count(*) AS placed
    FROM unique_orders
    WHERE order_datetime IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT location_id, later_date AS order_date, avg(placed) AS baseline
    FROM (SELECT *, order_date + unnest(range(7, 57, 7))::INT AS later_date FROM daily)
    WHERE later_date <= (SELECT max(order_date) FROM daily)
    GROUP BY location_id, later_date
    HAVING count(*) >= 4
)
SELECT location_id, order_date, coalesce(placed, 0) AS order_count, baseline,
    if(order_count > baseline, 'high', 'low') AS direction
FROM baselines
LEFT JOIN daily USING (location_id, order_date)
WHERE abs(order_count - baseline) >= 2.5 * sqrt(baseline)
