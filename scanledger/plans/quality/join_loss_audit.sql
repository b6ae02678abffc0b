SELECT problem, unmatched_id, count(*) AS row_count
FROM (
    SELECT 'study_without_patient', patient_id FROM imaging_studies ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT 'patient_without_study', patient_id FROM patients ANTI JOIN imaging_studies USING (patient_id)
    UNION ALL
    SELECT 'report_without_order', order_id FROM imaging_reports ANTI JOIN imaging_orders USING (order_id)
    UNION ALL
    SELECT 'order_without_report', order_id FROM imaging_orders ANTI JOIN imaging_reports USING (order_id)
    UNION ALL
    SELECT 'unknown_physician', attending_physician_id
    FROM imaging_orders ANTI JOIN physicians ON physician_id = attending_physician_id
    UNION ALL
    SELECT 'idle_physician', physician_id
    FROM physicians ANTI JOIN imaging_orders ON physician_id = attending_physician_id
    UNION ALL
    SELECT 'unknown_location', location_id FROM imaging_orders ANTI JOIN locations USING (location_id)
    UNION ALL
    SELECT 'idle_location', location_id FROM locations ANTI JOIN imaging_orders USING (location_id)
) AS losses (problem, unmatched_id)
GROUP BY ALL
