SELECT order_id, o.patient_id, o.modality_group AS modality, study_id AS prior_study_id, study_date AS prior_date,
    (order_datetime::DATE - study_date)::INT AS days_since_prior
FROM unique_orders o
LEFT JOIN (FROM dated_studies WHERE quality_score >= 60) s
    ON s.patient_id = o.patient_id AND s.modality_group = o.modality_group AND study_date < order_datetime::DATE
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY study_date DESC, study_id DESC) = 1
