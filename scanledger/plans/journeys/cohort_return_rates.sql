WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_patients
    FROM (SELECT patient_id, date_trunc('month', min(study_date))::DATE AS cohort_month FROM dated_studies GROUP BY 1)
)
SELECT cohort_month, date_diff('month', cohort_month, study_date)::INT AS months_later,
    count(DISTINCT patient_id) AS active_patients,
    cohort_patients,
    active_patients / cohort_patients AS return_rate
FROM dated_studies
JOIN cohorts USING (patient_id)
GROUP BY 1, 2, 4
