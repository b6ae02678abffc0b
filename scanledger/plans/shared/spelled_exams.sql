-- The exam that each spelling in the feeds means; spellings without letters are not listed.
SELECT modality,
    CASE letters
        WHEN 'XR' THEN 'XRAY' WHEN 'MR' THEN 'MRI' WHEN 'ULTRASOUND' THEN 'US' WHEN 'PT' THEN 'PET'
        WHEN 'MG' THEN 'MAMMO' ELSE letters
    END AS exam
FROM (
    SELECT modality, upper(regexp_replace(modality, '[^A-Za-z]', '', 'g')) AS letters
    FROM (
        SELECT modality FROM imaging_studies
        UNION SELECT modality FROM imaging_orders
        UNION SELECT modality FROM order_changes
    )
)
WHERE letters <> ''
