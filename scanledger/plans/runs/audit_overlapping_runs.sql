SELECT a.job_id, a.job_name, a.start_time, a.end_time,
    count(*) AS overlapping_runs,
    count(*) FILTER (b.start_time < a.start_time) AS already_running
FROM job_runs a
JOIN job_runs b
    ON a.job_name = b.job_name AND a.job_id <> b.job_id AND a.start_time < b.end_time AND b.start_time < a.end_time
WHERE a.end_time > a.start_time AND b.end_time > b.start_time
GROUP BY ALL
