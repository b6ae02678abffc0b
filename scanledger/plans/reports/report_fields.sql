SELECT study_id, report_title, impression FROM imaging_studies LEFT JOIN report_texts USING (study_id)
