"""wattline: Spark-native ingestion and analytics for hourly electricity-meter readings.

Raw export lines or broker messages are parsed into readings of one meter in one
month (24 hourly active and 24 hourly reactive values), stored as Parquet
partitioned by year and month, and summarised by DataFrame reports.  Every
function takes and returns Spark DataFrames, so the same code serves batch and
Structured Streaming jobs.
"""

from wattline.schema import READINGS_SCHEMA, LINES_SCHEMA, ENVELOPE_SCHEMA

__all__ = ["READINGS_SCHEMA", "LINES_SCHEMA", "ENVELOPE_SCHEMA"]
