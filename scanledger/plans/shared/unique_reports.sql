-- Each report once.
SELECT DISTINCT * FROM imaging_reports
