-- Each order once, as it is after the order corrections.
SELECT DISTINCT *, NULL::BIGINT AS last_change_id FROM imaging_orders ANTI JOIN latest_changes USING (order_id)
UNION ALL
SELECT order_id, patient_id, modality, order_datetime, location_id, attending_physician_id, change_id
FROM latest_changes
WHERE change_type <> 'DELETE'
