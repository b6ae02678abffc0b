-- The registry with its birth dates read.
SELECT p.* REPLACE (d.day AS dob) FROM patients p LEFT JOIN readable_dates d ON d.text = p.dob
