"""Reusable DataFrame transformations. They take no paths, so they work with any data source."""
