SELECT regexp_replace(path, '[^/:]+:', '', 'g') AS element_path,
    count(DISTINCT study_id) AS documents,
    count(*) AS occurrences,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM report_elements
JOIN (SELECT DISTINCT study_id, received_at FROM imaging_studies) USING (study_id)
GROUP BY 1
