SELECT source_table, modality, r.modality_group AS normalized_modality,
    coalesce(relaxed.modality_group, 'OTHER') AS relaxed_modality,
    count(*) AS row_count
FROM (
    SELECT 'imaging_studies' AS source_table, modality, modality_group FROM typed_studies
    UNION ALL
    SELECT 'imaging_orders', modality, modality_group FROM typed_orders
) r
LEFT JOIN modality_spellings relaxed ON spelling = upper(regexp_replace(modality, '[^A-Za-z]', '', 'g'))
GROUP BY ALL
