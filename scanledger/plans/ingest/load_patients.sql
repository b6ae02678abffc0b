SELECT *,
    CASE
        WHEN patient_name IS NULL THEN 'patient_name'
        WHEN dob IS NULL THEN 'dob'
        WHEN gender IS NULL THEN 'gender'
    END AS failed_column
FROM typed_patients
