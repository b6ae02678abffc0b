WITH marked AS (
    SELECT *, coalesce(order_datetime > lag(order_datetime) OVER in_time + INTERVAL 2 HOUR, true) AS begins
    FROM unique_orders
    WHERE order_datetime IS NOT NULL
    WINDOW in_time AS (PARTITION BY patient_id, location_id ORDER BY order_datetime)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY patient_id, location_id ORDER BY order_datetime) AS visit_no
    FROM marked
)
SELECT patient_id, location_id,
    min(order_datetime) AS visit_start,
    max(order_datetime) AS visit_end,
    count(*) AS order_count,
    count(*) - count(DISTINCT modality_group) AS repeat_orders
FROM numbered
GROUP BY patient_id, location_id, visit_no
