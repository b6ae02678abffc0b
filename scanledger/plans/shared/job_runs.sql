-- Each run's SUCCESS row, else its FAILED row, else its STARTED row.
SELECT * FROM audit_log
WHERE status IN ('SUCCESS', 'FAILED', 'STARTED')
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY list_position(['SUCCESS', 'FAILED', 'STARTED'], status)) = 1
