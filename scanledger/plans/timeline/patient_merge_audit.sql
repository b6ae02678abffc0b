WITH rulings AS (SELECT DISTINCT * FROM patient_merges)
SELECT merge_id, retired_patient_id, surviving_patient_id,
    CASE
        WHEN retired_patient_id = surviving_patient_id THEN 'self_merge'
        WHEN EXISTS (
            FROM rulings later
            WHERE later.retired_patient_id = m.retired_patient_id
                AND later.retired_patient_id <> later.surviving_patient_id
                AND (later.merged_at, later.merge_id) > (m.merged_at, m.merge_id)
        ) THEN 'superseded'
        WHEN survivor IN (SELECT patient_id FROM survivors) THEN 'circular'
        WHEN survivor <> surviving_patient_id THEN 'chained'
        ELSE 'final'
    END AS standing,
    coalesce(survivor, retired_patient_id) AS survivor_id,
    coalesce(survivor, retired_patient_id) IN (SELECT patient_id FROM patients) AS is_registered
FROM rulings m
LEFT JOIN survivors ON patient_id = retired_patient_id
