"""Attending physician analytics: patient handoffs and report sampling for peer review."""
