-- Every date text in the studies and the registry that reads as yyyy[-m[-d]], with its day.
SELECT text, day
FROM (
    SELECT text, try(make_date(
        nullif(part.y::INT, 0), coalesce(nullif(part.m, ''), '1')::INT, coalesce(nullif(part.d, ''), '1')::INT
    )) AS day
    FROM (
        SELECT text, regexp_extract(
            text, '(?s)^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[[:space:]]*$', ['y', 'm', 'd']
        ) AS part
        FROM (SELECT study_date AS text FROM imaging_studies UNION SELECT dob FROM patients)
    )
)
WHERE day IS NOT NULL
