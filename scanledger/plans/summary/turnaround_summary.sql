SELECT * EXCLUDE (as_of, location_id, attending_physician_id)
FROM weekly_summaries
WHERE as_of = TIMESTAMP '2025-12-15 06:00:00'
