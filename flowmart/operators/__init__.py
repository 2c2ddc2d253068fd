"""Reusable DataFrame operators: keys, spatial join, incremental merges, series."""
