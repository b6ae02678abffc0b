-- Each report once whose pair has both times.
SELECT * FROM unique_pairs WHERE minutes IS NOT NULL
