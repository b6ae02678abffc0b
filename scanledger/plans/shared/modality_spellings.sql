-- The exact spellings of each modality group; all others are OTHER.
SELECT * FROM (VALUES
    ('XR', 'XRAY'), ('XRAY', 'XRAY'), ('X-RAY', 'XRAY'),
    ('CT', 'CT'),
    ('MRI', 'MRI'), ('MR', 'MRI'),
    ('US', 'US'), ('ULTRASOUND', 'US')
) AS spellings (spelling, modality_group)
