SELECT modality_group AS modality,
    CASE WHEN dob <= study_date THEN least(age // 10 * 10, 90) ELSE -1 END::INT AS age_band,
    CASE WHEN gender[1] IN ('F', 'f') THEN 'F' WHEN gender[1] IN ('M', 'm') THEN 'M' ELSE 'OTHER' END AS gender,
    count(*) AS studies,
    count(DISTINCT patient_id) AS patients
FROM (
    SELECT *, year(study_date) - year(dob) - (strftime(study_date, '%m%d') < strftime(dob, '%m%d'))::INT AS age
    FROM dated_studies
    JOIN typed_patients USING (patient_id)
)
GROUP BY 1, 2, 3
