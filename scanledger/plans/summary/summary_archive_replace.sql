SELECT if(as_of = max(as_of) OVER (), 'current', 'archive') AS stored_in,
    * EXCLUDE (location_id, attending_physician_id)
FROM weekly_summaries
