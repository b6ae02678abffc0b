SELECT job_id, if(status = 'FAILED', 'failed', 'stuck') AS problem, job_name, start_time, error_message
FROM job_runs
WHERE status = 'FAILED'
    OR status = 'STARTED' AND start_time + INTERVAL 6 HOUR < (
        SELECT max(start_time) FROM audit_log WHERE status IN ('SUCCESS', 'FAILED', 'STARTED')
    )
