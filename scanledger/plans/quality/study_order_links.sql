SELECT * FROM linked_studies
