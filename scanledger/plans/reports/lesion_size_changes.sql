SELECT *, lag(study_date) OVER history AS previous_date, size_mm - lag(size_mm) OVER history AS change_mm
FROM (
    SELECT patient_id, replace(regexp_extract(tag, '\ssite="([^"]*)"', 1), '&amp;', '&') AS site, study_date,
        max(regexp_extract(tag, '\smm="(\d{1,4})"', 1)::INT) AS size_mm
    FROM dated_studies
    JOIN report_elements USING (study_id)
    WHERE depth = 3 AND path LIKE '%/Findings/Lesion' AND NOT in_namespace
        AND regexp_matches(tag, '\ssite="') AND regexp_matches(tag, '\smm="\d{1,4}"')
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY patient_id, site ORDER BY study_date)
