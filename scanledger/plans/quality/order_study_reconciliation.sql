WITH order_days AS (
    SELECT order_id, patient_id, modality_group, order_datetime::DATE AS order_date
    FROM unique_orders
    WHERE order_datetime IS NOT NULL
), matches AS (
    SELECT order_id, study_id
    FROM order_days
    JOIN dated_studies USING (patient_id, modality_group)
    WHERE study_date - order_date BETWEEN 0 AND 3
)
SELECT 'order_without_study' AS problem, order_id::VARCHAR AS record_id, patient_id, modality_group AS modality,
    order_date AS record_date
FROM order_days ANTI JOIN matches USING (order_id)
UNION ALL
SELECT 'study_without_order', study_id, patient_id, modality_group, study_date
FROM dated_studies ANTI JOIN matches USING (study_id)
