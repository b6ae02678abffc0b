-- Every report row, copies included, with each Monday run that covers it.
SELECT *
FROM (SELECT *, report_datetime::DATE + unnest(range(9))::INT + INTERVAL 6 HOUR AS as_of FROM imaging_reports)
WHERE isodow(as_of) = 1 AND report_datetime BETWEEN as_of - INTERVAL 7 DAY AND as_of
