"""Raw table ingestion: validation, typed loads, quarantine and corrections."""
