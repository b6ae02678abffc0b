WITH numbered AS (
    SELECT *,
        date_trunc('month', start_time)::DATE AS month_start,
        row_number() OVER (PARTITION BY job_name, month_start ORDER BY start_time, job_id) AS place
    FROM job_runs
), streaks AS (
    SELECT *, place - coalesce(max(place) FILTER (status <> 'FAILED') OVER so_far, 0) AS failures_in_a_row
    FROM numbered
    WINDOW so_far AS (PARTITION BY job_name, month_start ORDER BY place)
)
SELECT job_name, month_start,
    count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'STARTED') AS unfinished,
    avg(date_diff('microsecond', start_time, end_time) / 1e6) FILTER (status = 'SUCCESS') AS avg_success_seconds,
    max(failures_in_a_row) AS longest_failure_streak
FROM streaks
GROUP BY ALL
