SELECT *,
    breaches / total_studies AS breach_rate,
    sum(breaches) OVER four_weeks / sum(total_studies) OVER four_weeks AS breach_rate_4w
FROM (
    SELECT location_id, critical_finding_flag IS TRUE AS is_critical,
        date_trunc('week', report_datetime)::DATE AS week_start,
        count(*) AS total_studies,
        count(*) FILTER (minutes > if(critical_finding_flag, 4, 24) * 60) AS breaches
    FROM turnarounds
    GROUP BY ALL
)
WINDOW four_weeks AS (PARTITION BY location_id, is_critical ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING)
