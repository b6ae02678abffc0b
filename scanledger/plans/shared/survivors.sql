-- For each retired patient id, the id at the end of its chain of merges, or the smallest id of the cycle it runs into.
WITH RECURSIVE pointers AS (
    SELECT retired_patient_id AS id, arg_max(surviving_patient_id, (merged_at, merge_id)) AS target
    FROM patient_merges
    WHERE retired_patient_id <> surviving_patient_id
    GROUP BY 1
), walks AS (
    SELECT id AS patient_id, target, [id] AS passed FROM pointers
    UNION ALL
    SELECT w.patient_id, p.target, list_append(w.passed, w.target)
    FROM walks w
    JOIN pointers p ON p.id = w.target
    WHERE NOT list_contains(w.passed, w.target)
)
SELECT patient_id, arg_max(coalesce(list_min(passed[list_position(passed, target):]), target), len(passed)) AS survivor
FROM walks
GROUP BY patient_id
