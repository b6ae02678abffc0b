SELECT * FROM patient_timelines
