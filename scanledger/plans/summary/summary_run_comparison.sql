SELECT modality, location_id, attending_physician_id,
    CASE WHEN n.as_of IS NULL THEN 'old' WHEN o.as_of IS NULL THEN 'new' ELSE 'both' END AS presence,
    coalesce(o.total_studies, 0) AS old_studies,
    coalesce(n.total_studies, 0) AS new_studies,
    new_studies - old_studies AS studies_change,
    coalesce(o.critical_findings, 0) AS old_critical,
    coalesce(n.critical_findings, 0) AS new_critical,
    o.avg_turnaround_hrs AS old_avg_hrs,
    n.avg_turnaround_hrs AS new_avg_hrs
FROM (FROM weekly_summaries WHERE as_of = TIMESTAMP '2025-12-08 06:00:00') o
FULL JOIN (FROM weekly_summaries WHERE as_of = TIMESTAMP '2025-12-15 06:00:00') n
    USING (modality, location_id, attending_physician_id)
