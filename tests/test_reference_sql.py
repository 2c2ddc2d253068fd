"""Queries against their reference SQL run in DuckDB over the same files."""

import math
import os

import duckdb
import pytest

from flowmart import jobs
from flowmart.oracle import ORACLE_SQL

JOBS = {
    "ambiguous_clock_readings": jobs.ambiguous_clock_readings_job,
    "exact_duplicate_readings": jobs.exact_duplicate_readings_job,
    "flatten_weather_payloads": jobs.flatten_weather_payloads_job,
    "weather_duplicate_hours": jobs.weather_duplicate_hours_job,
    "weather_missing_hours": jobs.weather_missing_hours_job,
    "moved_stations": jobs.moved_stations_job,
    "report_monthly_seasonality": jobs.report_monthly_seasonality_job,
    "report_monthly_trend": jobs.report_monthly_trend_job,
    "direction_balance": jobs.direction_balance_job,
    "peak_hours": jobs.peak_hours_job,
    "weekend_average": jobs.weekend_average_job,
    "yearly_trend": jobs.yearly_trend_job,
    "rolling_7day_station_totals": jobs.rolling_7day_station_totals_job,
    "station_monthly_completeness": jobs.station_monthly_completeness_job,
    "weather_location_monthly_climate": jobs.weather_location_monthly_climate_job,
}
TABLES = ["counter_readings", "weather_hourly", "district_boundaries", "weather_payloads"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute("CREATE VIEW {0} AS SELECT * FROM read_parquet('{1}')".format(t, os.path.join(folder, t + ".parquet")))
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = sorted((tuple(_norm(v) for v in row) for row in JOBS[name](spark, folder).collect()), key=repr)
    assert got == _duck(folder, ORACLE_SQL[name])
