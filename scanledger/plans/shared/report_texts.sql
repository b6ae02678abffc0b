-- The title and impression of each study with a well-formed report.
SELECT study_id,
    arg_min(text, place) FILTER (depth = 2 AND name = 'Title' AND NOT in_namespace) AS report_title,
    arg_min(text, place) FILTER (depth = 2 AND name = 'Impression' AND NOT in_namespace) AS impression
FROM report_elements
GROUP BY study_id
