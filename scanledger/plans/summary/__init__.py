"""The turnaround summary job, with its published tables, audit trail and history."""
