SELECT modality_group AS modality, isodow(order_datetime)::INT AS order_weekday,
    hour(order_datetime)::INT AS order_hour,
    count(*) AS order_count,
    count(first_hours) AS reported,
    avg(first_hours) AS avg_turnaround_hrs
FROM unique_orders
LEFT JOIN (SELECT order_id, min(hours) AS first_hours FROM turnarounds GROUP BY order_id) USING (order_id)
WHERE order_datetime IS NOT NULL
GROUP BY ALL
