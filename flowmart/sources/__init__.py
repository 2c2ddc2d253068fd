"""Readers and writers at the edges of the warehouse."""

from flowmart.sources.raw import (
    COUNTER_READINGS_SCHEMA,
    DISTRICT_BOUNDARIES_SCHEMA,
    WEATHER_HOURLY_SCHEMA,
    WEATHER_PAYLOADS_SCHEMA,
    RawTables,
    ingest_counter_readings,
    ingest_district_boundaries,
    ingest_weather_hourly,
    read_counter_readings,
    read_district_boundaries,
    read_weather_hourly,
    read_weather_payloads,
)

__all__ = [
    "COUNTER_READINGS_SCHEMA",
    "DISTRICT_BOUNDARIES_SCHEMA",
    "WEATHER_HOURLY_SCHEMA",
    "WEATHER_PAYLOADS_SCHEMA",
    "RawTables",
    "ingest_counter_readings",
    "ingest_district_boundaries",
    "ingest_weather_hourly",
    "read_counter_readings",
    "read_district_boundaries",
    "read_weather_hourly",
    "read_weather_payloads",
]
