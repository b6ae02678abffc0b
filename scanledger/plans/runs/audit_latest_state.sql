WITH latest AS (
    SELECT *,
        coalesce(end_time, start_time) AS event_time,
        bool_or(status = 'FAILED') OVER (PARTITION BY job_id) AS ever_failed
    FROM audit_log
    WHERE status IN ('SUCCESS', 'FAILED', 'STARTED')
    QUALIFY row_number() OVER (
        PARTITION BY job_id ORDER BY event_time DESC, list_position(['SUCCESS', 'FAILED', 'STARTED'], status)
    ) = 1
)
SELECT job_id, job_name, status, start_time, end_time, error_message, ever_failed,
    status = 'SUCCESS' AND row_number() OVER newest_first = 1 AS is_current
FROM latest
WINDOW newest_first AS (PARTITION BY job_name, status ORDER BY event_time DESC, job_id DESC)
