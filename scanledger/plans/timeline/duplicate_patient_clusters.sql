WITH RECURSIVE records AS (
    SELECT patient_id, dob, regexp_replace(trim(lower(patient_name), ' '), ' +', ' ', 'g') AS name
    FROM typed_patients
    WHERE dob IS NOT NULL AND name <> ''
), links AS (
    -- DuckDB's levenshtein counts bytes, so one edit is spelled out in characters.
    SELECT a.patient_id AS a, b.patient_id AS b
    FROM records a
    JOIN records b ON a.dob = b.dob AND a.patient_id <> b.patient_id
    WHERE list_bool_or([
        left(a.name, i) = left(b.name, i) AND (
            substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
            OR substr(a.name, i + 1) = substr(b.name, i + 2)
        )
        FOR i IN range(length(a.name) + 1)
    ])
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS patient_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY a
