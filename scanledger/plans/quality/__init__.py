"""Data quality checks for rows dropped by joins, unmapped spellings and invalid rows by location."""
