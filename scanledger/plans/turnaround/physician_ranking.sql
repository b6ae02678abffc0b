SELECT modality_group AS modality, attending_physician_id, physician_name,
    count(*) AS total_studies,
    median(hours) AS median_hrs,
    (rank() OVER (PARTITION BY modality_group ORDER BY median(minutes)))::INT AS speed_rank,
    any_value(group_median) AS modality_median_hrs
FROM (SELECT *, median(hours) OVER (PARTITION BY modality_group) AS group_median FROM turnarounds)
LEFT JOIN physicians ON physician_id = attending_physician_id
GROUP BY 1, 2, 3
HAVING count(*) >= 5
