-- Each patient's successive demographics, with the time span in which they were valid.
WITH states AS (
    SELECT patient_id, patient_name, dob, gender, NULL::TIMESTAMP AS valid_from FROM patients
    UNION ALL
    SELECT patient_id, patient_name, dob, gender, changed_at
    FROM patient_changes
    QUALIFY row_number() OVER (PARTITION BY patient_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
    QUALIFY [patient_name, dob, gender] IS DISTINCT FROM lag([patient_name, dob, gender]) OVER history
)
SELECT patient_id, (row_number() OVER history)::INT AS version_no, patient_name, dob, gender, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
