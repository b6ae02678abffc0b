SELECT modality_group AS modality, location_id,
    count(*) AS total_studies,
    quantile_cont(hours, 0.5) AS p50_hrs,
    quantile_cont(hours, 0.9) AS p90_hrs,
    quantile_cont(hours, 0.99) AS p99_hrs,
    max(hours) AS max_hrs
FROM turnarounds
GROUP BY ALL
