WITH requests AS (
    SELECT order_id, patient_id, exam, order_datetime,
        location_id IS NOT NULL AND attending_physician_id IS NOT NULL
            AND coalesce(order_datetime <= lag(order_datetime) OVER same_request + INTERVAL 15 MINUTE, false)
            AS is_repeat
    FROM corrected_orders
    JOIN spelled_exams USING (modality)
    WHERE patient_id <> 77000 AND order_datetime IS NOT NULL
    WINDOW same_request AS (
        PARTITION BY patient_id, exam, location_id, attending_physician_id ORDER BY order_datetime, order_id
    )
),
answers AS (
    SELECT order_id, study_id, study_date
    FROM dated_studies
    JOIN spelled_exams USING (modality)
    JOIN requests USING (patient_id, exam)
    WHERE NOT is_repeat AND study_date - order_datetime::DATE BETWEEN 0 AND 3
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY order_datetime DESC, order_id DESC) = 1
),
first_answers AS (
    SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY study_date, study_id) = 1
),
readings AS (
    SELECT order_id, count(*) AS signed, min(report_datetime) AS first_report_at,
        bool_or(critical_finding_flag) AS flagged
    FROM unique_reports
    GROUP BY order_id
)
SELECT o.* EXCLUDE (last_change_id), study_id, study_date,
    coalesce(signed, 0) AS reports,
    first_report_at,
    coalesce(flagged, false) AS ever_critical,
    CASE
        WHEN signed > 0 THEN 'reported'
        WHEN study_id IS NOT NULL THEN 'unread'
        WHEN coalesce(o.patient_id, 77000) = 77000 OR o.order_datetime IS NULL OR coalesce(modality, '') = ''
            THEN 'untraceable'
        WHEN is_repeat THEN 'rekeyed'
        ELSE 'not_scanned'
    END AS stage
FROM corrected_orders o
LEFT JOIN requests USING (order_id)
LEFT JOIN first_answers USING (order_id)
LEFT JOIN readings USING (order_id)
