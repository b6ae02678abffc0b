-- Each study with a readable date, once.
SELECT DISTINCT * FROM typed_studies WHERE study_date IS NOT NULL
