"""Monitoring metrics for scheduled jobs, derived from the audit log."""
