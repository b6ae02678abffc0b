-- Each dated study with the patient's last order of its exam, repeats aside, on that day or the three before.
SELECT study_id, s.patient_id, x.exam, study_date, quality_score,
    CASE
        WHEN s.patient_id = 77000 OR x.exam IS NULL THEN 'untraceable'
        WHEN order_id IS NULL THEN 'no_order'
        ELSE 'linked'
    END AS link,
    order_id, location_id,
    (study_date - order_datetime::DATE)::INT AS days_waited
FROM dated_studies s
LEFT JOIN spelled_exams x USING (modality)
LEFT JOIN (SELECT * FROM traceable_orders WHERE repeats_order_id IS NULL) o
    ON o.patient_id = s.patient_id
    AND o.exam = x.exam
    AND order_datetime::DATE BETWEEN study_date - 3 AND study_date
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY order_datetime DESC, order_id DESC) = 1
