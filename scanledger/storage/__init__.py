"""Storage layer: Parquet tables with atomic commits, the job audit trail and the shared work directory."""
