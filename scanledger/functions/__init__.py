"""Column expressions for dates, timezone-naive timestamps, modality groups and XML report content."""
