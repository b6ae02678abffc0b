WITH events AS (
    SELECT DISTINCT *, coalesce(end_time, start_time) AS event_time FROM audit_log
), outages AS (
    SELECT job_name, event_time,
        split(regexp_replace(coalesce(error_message, ''), '[0-9]+', '#', 'g'), chr(10)) AS lines,
        array_to_string([line FOR line, place IN lines IF list_position(lines, line) = place], ' | ') AS cause,
        (
            SELECT min(s.event_time) FROM events s
            WHERE s.status = 'SUCCESS' AND s.job_name = f.job_name AND s.event_time >= f.event_time
        ) AS recovered_at
    FROM events f
    WHERE status = 'FAILED'
)
SELECT job_name, cause,
    count(*) AS failures,
    min(event_time) AS first_failed_at,
    max(event_time) AS last_failed_at,
    count(*) - count(recovered_at) AS unresolved,
    avg(hours) AS avg_outage_hrs,
    max(hours) AS max_outage_hrs
FROM (
    SELECT *, date_diff('minute', date_trunc('minute', event_time), date_trunc('minute', recovered_at)) / 60 AS hours
    FROM outages
)
GROUP BY 1, 2
