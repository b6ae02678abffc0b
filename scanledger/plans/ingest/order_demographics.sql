SELECT order_id, o.patient_id, order_datetime, version_no, patient_name, dob, gender,
    valid_to IS NOT NULL AS changed_since
FROM unique_orders o
LEFT JOIN demographic_versions v
    ON v.patient_id = o.patient_id
    AND order_datetime >= coalesce(valid_from, '-infinity')
    AND order_datetime < coalesce(valid_to, 'infinity')
WHERE order_datetime IS NOT NULL
