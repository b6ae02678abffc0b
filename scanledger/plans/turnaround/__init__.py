"""Turnaround and critical finding metrics beyond the summary's averages. Redelivered rows are deduplicated."""
