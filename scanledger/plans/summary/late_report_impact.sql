SELECT as_of,
    count(*) AS reports,
    count(*) FILTER (received_at > as_of) AS missed,
    count(*) FILTER (received_at > as_of AND critical_finding_flag) AS missed_critical,
    count(*) FILTER (received_at > as_of + INTERVAL 24 HOUR) AS missed_after_grace,
    missed / reports AS missed_share,
    max(received_at) AS last_received_at
FROM (SELECT *, report_datetime::DATE + unnest(range(9))::INT + INTERVAL 6 HOUR AS as_of FROM unique_reports)
WHERE isodow(as_of) = 1 AND report_datetime BETWEEN as_of - INTERVAL 7 DAY AND as_of
GROUP BY as_of
