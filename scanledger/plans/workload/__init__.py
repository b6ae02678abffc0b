"""Workload metrics per location: order volume, backlog and distinct patients."""
