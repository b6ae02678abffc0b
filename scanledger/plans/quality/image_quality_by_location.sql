SELECT location_id, location_name, exam,
    count(*) AS studies,
    avg(quality_score) AS avg_quality,
    count(*) FILTER (quality_score < 60) AS poor_studies,
    poor_studies / studies AS poor_share
FROM linked_studies
LEFT JOIN locations USING (location_id)
WHERE quality_score BETWEEN 0 AND 100
GROUP BY 1, 2, 3
