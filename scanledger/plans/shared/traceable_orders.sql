-- Each timed order of an identified patient and a stated exam, with the order that it repeats, if any.
WITH requests AS (
    SELECT * FROM unique_orders JOIN spelled_exams USING (modality)
    WHERE patient_id <> 77000 AND order_datetime IS NOT NULL
)
SELECT o.order_id, o.patient_id, o.exam, o.location_id, o.attending_physician_id, o.order_datetime,
    e.order_id AS repeats_order_id,
    epoch(o.order_datetime - e.order_datetime) AS seconds_apart
FROM requests o
LEFT JOIN requests e
    ON e.patient_id = o.patient_id
    AND e.exam = o.exam
    AND e.location_id = o.location_id
    AND e.attending_physician_id = o.attending_physician_id
    AND (e.order_datetime, e.order_id) < (o.order_datetime, o.order_id)
    AND o.order_datetime <= e.order_datetime + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY e.order_datetime DESC, e.order_id DESC) = 1
