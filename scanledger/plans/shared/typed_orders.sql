-- All order rows, copies included, with their modality group.
SELECT o.*, coalesce(m.modality_group, 'OTHER') AS modality_group
FROM imaging_orders o
LEFT JOIN modality_spellings m ON m.spelling = o.modality
