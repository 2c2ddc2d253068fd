"""Every table and report of a made-up city small enough to work out by hand.

Alba counts in the district Nord, Borgo in Sud, and Lago far from both.
"""

import datetime as dt
from decimal import Decimal

import pytest

from flowmart import jobs
from flowmart.plans import reports

T, D = dt.datetime, dt.date

# Time, counter, passages inbound, outbound and in total, arrival batch.
READINGS = [
    ("2025-01-01T08:00:00+01:00", "Alba", 10, 2, 12, 1),  # a holiday
    ("2025-01-02T08:00:00+01:00", "Alba", 20, 4, 24, 1),
    ("2025-01-02T08:00:00+01:00", "Alba", 30, 6, 36, 2),  # replaces the one above
    ("2025-01-04 17:00:00", "Alba", 1, 9, 10, 1),  # a Saturday
    ("2024-07-01T12:00:00+02:00", "Alba", 40, 40, 80, 1),
    ("2025-01-02T17:00:00+01:00", "Borgo", 5, 15, 20, 1),
    ("2025-01-06T17:00:00+01:00", "Borgo", None, None, None, 1),  # a holiday, without weather
    ("2024-07-01T12:30:00+02:00", "Borgo", 2, 2, 4, 1),  # off the hour
    ("2025-01-02T08:00:00+01:00", "Lago", 3, 1, 4, 1),
    ("2025-01-02T08:00:00+01:00", None, 7, 7, 14, 1),
    ("2019-01-02T08:00:00+01:00", "Alba", 1, 1, 2, 1),  # before the reporting window
    (None, "Alba", 1, 1, 2, 1),
]
POSITIONS = {"Alba": "0.5, 0.5", "Borgo": "-0.5,0.5", "Lago": "5.0, 5.0", None: None}
WEATHER = [
    (T(2024, 7, 1, 12), 30.0, 31.0, 95),
    (T(2025, 1, 1, 8), 5.0, 3.0, 0),
    (T(2025, 1, 2, 8), 9.0, 7.0, 61),
    (T(2025, 1, 2, 17), 14.0, 14.0, 61),
    (T(2025, 1, 2, 17), 15.0, 14.0, 61),  # a revision: the greater temperature counts
    (T(2025, 1, 4, 17), 12.123, None, 3),
]
OUTLINES = {"Nord": "[[[0,0],[1,0],[1,1],[0,1],[0,0]]]", "Sud": "[[[0,-2],[1,-2],[1,0],[0,0],[0,-2]]]"}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))
    readings = [(time, name, i, o, t, POSITIONS[name], batch) for time, name, i, o, t, batch in READINGS]
    schema = "data string, colonnina string, direzione_centro bigint, direzione_periferia bigint, totale bigint, geo_point_2d string, load_batch int"
    spark.createDataFrame(readings, schema).write.parquet(folder + "/counter_readings.parquet")
    schema = "time timestamp_ntz, temperature_2m double, apparent_temperature double, weather_code bigint"
    spark.createDataFrame(WEATHER, schema).write.parquet(folder + "/weather_hourly.parquet")
    outline = "struct<type: string, geometry: struct<type: string, coordinates: string>>"
    schema = f"quartiere string, geo_point_2d struct<lon: double, lat: double>, geo_shape {outline}"
    districts = [(name, (0.5, 0.5), ("Feature", ("Polygon", shape))) for name, shape in OUTLINES.items()]
    spark.createDataFrame(districts * 2, schema).write.parquet(folder + "/district_boundaries.parquet")
    return folder


def rounded(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=repr)


def grown(now, before):
    return (now - before) / before * 100


EXPECTED = {
    "clean_weather": [
        (T(2024, 7, 1, 12), Decimal("30.00"), Decimal("31.00"), 95), (T(2025, 1, 1, 8), Decimal("5.00"), Decimal("3.00"), 0),
        (T(2025, 1, 2, 8), Decimal("9.00"), Decimal("7.00"), 61), (T(2025, 1, 2, 17), Decimal("15.00"), Decimal("14.00"), 61),
        (T(2025, 1, 4, 17), Decimal("12.12"), None, 3),
    ],
    "clean_stations": [
        *[("Alba", 0.5, 0.5, T(*t)) for t in ((2024, 7, 1, 12), (2025, 1, 1, 8), (2025, 1, 2, 8), (2025, 1, 4, 17))],
        *[("Borgo", -0.5, 0.5, T(*t)) for t in ((2024, 7, 1, 12, 30), (2025, 1, 2, 17), (2025, 1, 6, 17))],
        ("Lago", 5.0, 5.0, T(2025, 1, 2, 8)),
    ],
    "build_dim_date": [
        (1, D(2024, 7, 1), 2024, 7, 1, 0, 0), (2, D(2025, 1, 1), 2025, 1, 1, 0, 1), (3, D(2025, 1, 2), 2025, 1, 2, 0, 0),
        (4, D(2025, 1, 4), 2025, 1, 4, 1, 0), (5, D(2025, 1, 6), 2025, 1, 6, 0, 1),
    ],
    "build_dim_hour": [(1, 8, "Mattina"), (2, 12, "Pomeriggio"), (3, 17, "Pomeriggio")],
    "build_dim_weather": [
        (1, T(2024, 7, 1, 12), Decimal("30.00"), Decimal("31.00"), 95, "Temporale", "Caldo"),
        (2, T(2025, 1, 1, 8), Decimal("5.00"), Decimal("3.00"), 0, "Cielo Sereno", "Freddo"),
        (3, T(2025, 1, 2, 8), Decimal("9.00"), Decimal("7.00"), 61, "Pioggia", "Freddo"),
        (4, T(2025, 1, 2, 17), Decimal("15.00"), Decimal("14.00"), 61, "Pioggia", "Mite"),
        (5, T(2025, 1, 4, 17), Decimal("12.12"), None, 3, "Nuvoloso", "Mite"),
    ],
    "build_dim_station": [(1, "Alba", 0.5, 0.5, 1), (2, "Borgo", -0.5, 0.5, 2), (3, "Lago", 5.0, 5.0, None)],
    "nearest_district_per_station": [
        ("Alba", 0.5, 0.5, "Nord", 0.0), ("Borgo", -0.5, 0.5, "Sud", 1.0), ("Lago", 5.0, 5.0, None, None),
    ],
    "build_fact_reading": [
        (1, 2, 1, 1, 40, 40, 80), (1, 2, 2, None, 2, 2, 4), (2, 1, 1, 2, 10, 2, 12), (3, 1, 1, 3, 30, 6, 36),
        (3, 1, 3, 3, 3, 1, 4), (3, 3, 2, 4, 5, 15, 20), (4, 3, 1, 5, 1, 9, 10), (5, 3, 2, None, None, None, None),
    ],
    "report_rush_hour_directions": [(8, "avg_inbound", 43 / 3), (8, "avg_outbound", 3.0), (17, "avg_inbound", 3.0), (17, "avg_outbound", 12.0)],
    "report_district_directions": [
        ("Nord", "avg_outbound", 17 / 3), ("Nord", "avg_inbound", 41 / 3), ("Sud", "avg_outbound", 15.0),
        ("Sud", "avg_inbound", 5.0), (None, "avg_outbound", 1.0), (None, "avg_inbound", 3.0),
    ],
    "report_station_traffic_map": [("Alba", "Nord", 0.5, 0.5, 58 / 3), ("Borgo", "Sud", -0.5, 0.5, 20.0), ("Lago", None, 5.0, 5.0, 4.0)],
    "report_hourly_profile": [
        (2, "Mattina", 8, "Nord", 48), (2, "Mattina", 8, None, 4), (3, "Pomeriggio", 12, "Nord", 80),
        (3, "Pomeriggio", 12, "Sud", 4), (3, "Pomeriggio", 17, "Nord", 10), (3, "Pomeriggio", 17, "Sud", 20),
    ],
    "report_traffic_by_precipitation": [
        ("NO", "Cielo Sereno", 12.0), ("NO", "Nuvoloso", 10.0), ("SI", "Pioggia", 20.0), ("Temporale", "Temporale", 80.0), (None, None, 4.0),
    ],
    "report_traffic_by_day_type": [
        ("Feriale", "Nord", 36.0), ("Feriale", "Sud", 20.0), ("Feriale", None, 4.0),
        ("Weekend/Festivo", "Nord", 11.0), ("Weekend/Festivo", "Sud", None),
    ],
    "report_traffic_by_temperature": [("Freddo", 52 / 3), ("Mite", 15.0), ("Caldo", 80.0), (None, 4.0)],
    "top_districts": [(1, "Nord", 138), (2, "Sud", 24)],
    "cold_or_rain_average": [("cold", 52 / 3, 3), ("rain", 35.0, 4), ("cold_and_rain", 20.0, 2), ("cold_or_rain", 30.4, 5)],
    "yearly_trend": [(2024, 84, 42.0, 2, None), (2025, 82, 16.4, 3, grown(16.4, 42))],
    "rainy_day_trend": [(2024, 84, 42.0, 2, None), (2025, 60, 20.0, 3, grown(20, 42))],
    "densest_district": [(1, "Nord", 138, 1.0, 138.0)],
    "district_weekend_shift": [("Nord", 128 / 3, 10.0, grown(10, 128 / 3))],
    "district_share_by_year": [
        (2024, "Nord", 80, 8000 / 84), (2024, "Sud", 4, 400 / 84), (2025, "Nord", 58, 5800 / 82), (2025, "Sud", 20, 2000 / 82), (2025, None, 4, 400 / 82),
    ],
    "district_daily_totals": [
        (D(2024, 7, 1), "Nord", 40, 40, 80, 1, 1), (D(2024, 7, 1), "Sud", 2, 2, 4, 1, 1), (D(2025, 1, 1), "Nord", 10, 2, 12, 1, 1),
        (D(2025, 1, 2), "Nord", 30, 6, 36, 1, 1), (D(2025, 1, 2), "Sud", 5, 15, 20, 1, 1), (D(2025, 1, 2), None, 3, 1, 4, 1, 1),
        (D(2025, 1, 4), "Nord", 1, 9, 10, 1, 1), (D(2025, 1, 6), "Sud", None, None, None, 1, 1),
    ],
    "holiday_effect_by_hour": [
        ("holiday", 8, 12.0, 1, 1), ("holiday", 17, None, 1, 1), ("weekend", 17, 10.0, 1, 1),
        ("workday", 8, 20.0, 2, 1), ("workday", 12, 42.0, 2, 1), ("workday", 17, 20.0, 1, 1),
    ],
    "temperature_response_curve": [(5, 12.0, 1, 1), (9, 20.0, 2, 1), (12, 10.0, 1, 1), (15, 20.0, 1, 1), (30, 80.0, 1, 1)],
    "weather_by_hour_band": [
        ("Mattina", "Cielo Sereno", 12.0, 1), ("Mattina", "Pioggia", 20.0, 2), ("Pomeriggio", "Nuvoloso", 10.0, 1),
        ("Pomeriggio", "Pioggia", 20.0, 1), ("Pomeriggio", "Temporale", 80.0, 1), ("Pomeriggio", None, 4.0, 2),
    ],
    "station_yearly_growth": [
        ("Alba", 2024, 80.0, 1, None), ("Alba", 2025, 58 / 3, 3, grown(58 / 3, 80)), ("Borgo", 2024, 4.0, 1, None),
        ("Borgo", 2025, 20.0, 2, 400.0), ("Lago", 2025, 4.0, 1, None),
    ],
    "station_direction_balance": [
        ("Alba", "morning", 40, 8, 40 / 48), ("Alba", "evening", 1, 9, 0.1), ("Borgo", "evening", 5, 15, 0.25), ("Lago", "morning", 3, 1, 0.75),
    ],
    "station_hour_profile": [
        ("Alba", "Feriale", 8, 30.0, 6.0, 36.0, 1), ("Alba", "Feriale", 12, 40.0, 40.0, 80.0, 1), ("Alba", "Weekend/Festivo", 8, 10.0, 2.0, 12.0, 1),
        ("Alba", "Weekend/Festivo", 17, 1.0, 9.0, 10.0, 1), ("Borgo", "Feriale", 12, 2.0, 2.0, 4.0, 1), ("Borgo", "Feriale", 17, 5.0, 15.0, 20.0, 1),
        ("Borgo", "Weekend/Festivo", 17, None, None, None, 1), ("Lago", "Feriale", 8, 3.0, 1.0, 4.0, 1),
    ],
    "station_rank_within_district": [
        (2024, "Nord", "Alba", 80, 1), (2024, "Sud", "Borgo", 4, 1), (2025, "Nord", "Alba", 58, 1), (2025, "Sud", "Borgo", 20, 1), (2025, None, "Lago", 4, 1),
    ],
    "measure_summary_by_district": [
        ("Nord", 81, 57, 138, 20.25, 14.25, 34.5, 7.5, 4), ("Sud", 7, 17, 24, 3.5, 8.5, 12.0, 8.5, 3), (None, 3, 1, 4, 3.0, 1.0, 4.0, 1.0, 1),
    ],
    "approx_stations_per_district_month": [
        ("Nord", D(2024, 7, 1), 1, 1), ("Sud", D(2024, 7, 1), 1, 1), ("Nord", D(2025, 1, 1), 1, 3), ("Sud", D(2025, 1, 1), 1, 2), (None, D(2025, 1, 1), 1, 1),
    ],
    "unmatched_stations": [("Lago", 5.0, 5.0, 1, 4)],
    "readings_without_weather": [(2024, "off_hour", 1), (2025, "hour_missing", 1)],
    "audit_row_counts": [("raw_readings", 12), ("raw_weather", 6), ("fact_reading", 8)],
    "audit_station_activity": [
        (1, "Alba", D(2024, 7, 1), D(2025, 1, 4), 4), (2, "Borgo", D(2024, 7, 1), D(2025, 1, 6), 3), (3, "Lago", D(2025, 1, 2), D(2025, 1, 2), 1),
    ],
    "audit_data_coverage": [(8, 1007400, 0.0)],
    "annual_average_daily_traffic": [
        ("Alba", 2024, 1920.0, 1, 1), ("Alba", 2025, (12 + 36 + 10) * 24 / 3, 3, 1), ("Borgo", 2024, 96.0, 1, 1), ("Borgo", 2025, 480.0, 1, 1), ("Lago", 2025, 96.0, 1, 1),
    ],
    "reconcile_incremental_load": [(D(2024, 7, 1), 2, 0, 0, 84, 84), (D(2025, 1, 1), 6, 0, 1, 82, 70)],
    "weather_revision_log": [
        (T(2025, 1, 2, 17), 14.0, 14.0, 61, 1, False, False), (T(2025, 1, 2, 17), 15.0, 14.0, 61, 1, True, False),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, city, name):
    assert rounded(getattr(jobs, name + "_job")(spark, city).collect()) == rounded(EXPECTED[name])


def test_clean_readings_keep_the_latest_delivery(spark, city):
    found = {(r.ts, r.station, r.date, r.hour, r.inbound, r.outbound, r.total, r.load_batch) for r in jobs.clean_readings_job(spark, city).collect()}
    kept = [row for i, row in enumerate(READINGS) if i not in (1, 10, 11)]
    times = [T.fromisoformat(row[0][:19]) for row in kept]
    assert found == {(ts, row[1], ts.date(), ts.hour, *row[2:]) for ts, row in zip(times, kept)}


def test_extract_serves_the_reports(spark, city):
    extract = jobs.build_dashboard_extract_job(spark, city)
    rows = {(r.station, r.date, r.hour): r for r in extract.collect()}
    assert len(rows) == 8 and extract.columns == reports.EXTRACT_COLUMNS
    assert tuple(rows["Alba", D(2025, 1, 4), 17]) == (
        D(2025, 1, 4), 2025, 1, 4, 1, 0, "Weekend/Festivo", 17, "Pomeriggio", "Alba", 0.5, 0.5, "Nord", 1.0,
        Decimal("12.12"), None, 3, "Nuvoloso", "Mite", "NO", 1, 9, 10,
    )
    assert rows["Borgo", D(2025, 1, 6), 17][14:] == (None,) * 9
    for name in ("report_hourly_profile", "report_traffic_by_precipitation", "report_traffic_by_temperature", "cold_or_rain_average", "densest_district"):
        assert rounded(getattr(reports, name.removeprefix("report_"))(extract).collect()) == rounded(EXPECTED[name])


def test_reports_join_only_what_they_read(spark, city):
    def plan(name):
        frame = getattr(jobs, name + "_job")(spark, city)
        return frame._jdf.queryExecution().optimizedPlan().toString()

    without_joins = ["yearly_trend", "station_yearly_growth", "station_hour_profile", "station_direction_balance", "holiday_effect_by_hour", "report_rush_hour_directions"]
    for name in without_joins + ["audit_row_counts", "audit_data_coverage"]:
        assert "Join" not in plan(name), name
    for name in ("report_traffic_by_temperature", "cold_or_rain_average", "report_district_directions"):
        assert plan(name).count("Join") == 1, name
