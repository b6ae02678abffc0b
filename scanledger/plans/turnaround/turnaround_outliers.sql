WITH quartiles AS (
    SELECT modality_group, location_id,
        list(minutes ORDER BY minutes)[(count(*) + 3) // 4] AS q1,
        list(minutes ORDER BY minutes)[(3 * count(*) + 3) // 4] AS q3
    FROM turnarounds
    GROUP BY ALL
)
SELECT report_id, order_id, modality_group AS modality, location_id, hours AS turnaround_hrs,
    (q3 + 3 * (q3 - q1)) / 60 AS fence_hrs,
    if(minutes < 0, 'negative', 'slow') AS reason
FROM turnarounds
JOIN quartiles USING (modality_group, location_id)
WHERE minutes < 0 OR minutes > q3 + 3 * (q3 - q1)
