SELECT grouping(modality_group, location_id, attending_physician_id)::INT AS subtotal_level,
    modality_group AS modality, location_id, attending_physician_id,
    count(*) AS total_studies,
    count(DISTINCT patient_id) AS patients,
    avg(hours) AS avg_turnaround_hrs,
    count(*) FILTER (critical_finding_flag) AS critical_findings
FROM turnarounds
GROUP BY CUBE (modality_group, location_id, attending_physician_id)
HAVING count(*) > 0
