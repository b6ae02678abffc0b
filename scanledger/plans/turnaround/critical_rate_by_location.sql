SELECT location_id, location_name,
    count(*) AS reports,
    count(*) FILTER (critical_finding_flag) AS observed,
    sum(rate) AS expected,
    observed / nullif(expected, 0) AS ratio
FROM (
    SELECT *, avg(critical_finding_flag::INT) OVER (PARTITION BY modality_group) AS rate
    FROM unique_pairs
    WHERE critical_finding_flag IS NOT NULL
)
LEFT JOIN locations USING (location_id)
GROUP BY 1, 2
