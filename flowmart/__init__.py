"""flowmart: a Spark warehouse and report library for city bicycle-counter data.

The library lands raw counter readings, hourly weather and district outlines,
cleans them, assigns counters to districts with a spatial join, builds a star
schema (four dimensions around a reading fact) through full or incremental
loads with stable integer keys, and answers the reporting and quality
questions asked of that warehouse.  Every step is a DataFrame transformation
so that Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["config"]
