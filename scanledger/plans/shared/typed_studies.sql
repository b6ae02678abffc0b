-- All study rows, copies included, with their date read and their modality group.
SELECT s.* REPLACE (d.day AS study_date), coalesce(m.modality_group, 'OTHER') AS modality_group
FROM imaging_studies s
LEFT JOIN readable_dates d ON d.text = s.study_date
LEFT JOIN modality_spellings m ON m.spelling = s.modality
