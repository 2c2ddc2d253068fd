"""Column functions on small hand-built rows, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from flowmart.functions.calendar import holiday_flag, weekend_flag
from flowmart.functions.geometry import boundary_area, parse_boundary, point_matches_boundary
from flowmart.functions.labels import hour_band, temperature_band, weather_description
from flowmart.functions.position import parse_lat_lon
from flowmart.functions.time import clock_time, in_window, instant_to_ntz, ntz_to_instant


def test_clock_time_ignores_offset_and_rejects_junk(spark):
    rows = [
        ("2024-10-27T02:00:00+02:00",),
        ("2024-10-27T02:00:00+01:00",),
        ("2024-10-27 02:00:00",),
        ("2024-03-05T08:15:00+01:00",),
        (None,),
        ("not a time",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "data string").select(clock_time("data")).collect()]
    assert got == [
        dt.datetime(2024, 10, 27, 2),
        dt.datetime(2024, 10, 27, 2),
        dt.datetime(2024, 10, 27, 2),
        dt.datetime(2024, 3, 5, 8, 15),
        None,
        None,
    ]


def test_window_is_half_open(spark):
    rows = [(dt.datetime(2020, 12, 31, 23),), (dt.datetime(2021, 1, 1),), (dt.datetime(2025, 12, 31, 23),), (dt.datetime(2026, 1, 1),)]
    got = [r[0] for r in spark.createDataFrame(rows, "ts timestamp_ntz").select(in_window("ts")).collect()]
    assert got == [False, True, True, False]


def test_instant_round_trip_keeps_every_clock_hour(spark):
    hours = [dt.datetime(2024, 3, 31, 2), dt.datetime(2024, 10, 27, 2), dt.datetime(2024, 10, 27, 3)]
    df = spark.createDataFrame([(h,) for h in hours], "ts timestamp_ntz")
    back = df.select(instant_to_ntz(ntz_to_instant("ts")).alias("ts")).collect()
    assert [r.ts for r in back] == hours


def test_positions_latitude_first_both_formats_and_junk(spark):
    rows = [("44.501234, 11.301234",), ("44.50123412345678,11.3012341234567",), ("44.5",), ("",), (None,), ("a, b",)]
    lat, lon = parse_lat_lon("p")
    got = [tuple(r) for r in spark.createDataFrame(rows, "p string").select(lat, lon).collect()]
    assert got == [
        (44.501234, 11.301234),
        (44.50123412345678, 11.3012341234567),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_labels(spark):
    df = spark.createDataFrame(
        [(0, 0, 9.99), (6, 2, 10.0), (12, 45, 25.0), (18, 63, 25.01), (23, 99, None), (5, None, -3.0), (11, 4, 12.0)],
        "hour int, weather_code int, temperature double",
    )
    got = [
        tuple(r)
        for r in df.select(
            hour_band("hour"), weather_description("weather_code"), temperature_band(F.col("temperature").cast("decimal(10,2)"))
        ).collect()
    ]
    assert got == [
        ("Notte", "Cielo Sereno", "Freddo"),
        ("Mattina", "Nuvoloso", "Mite"),
        ("Pomeriggio", "Nebbia", "Mite"),
        ("Sera", "Pioggia", "Caldo"),
        ("Sera", "Temporale", "Caldo"),
        ("Notte", "Altro", "Freddo"),
        ("Mattina", "Altro", "Mite"),
    ]


def test_calendar_flags(spark):
    days = [dt.date(2024, 12, 25), dt.date(2024, 12, 28), dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2024, 4, 1)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    got = [tuple(r) for r in df.select(weekend_flag("date"), holiday_flag("date")).collect()]
    # Christmas (Wednesday), a Saturday, a Sunday, a Monday, Easter Monday (movable: no holiday).
    assert got == [(0, 1), (1, 0), (1, 0), (0, 0), (0, 0)]


def test_point_in_polygon_with_hole_and_tolerance(spark):
    # A 1x1 square with a 0.2x0.2 hole in the middle, as GeoJSON [lon, lat] rings.
    square = "[[[0,0],[1,0],[1,1],[0,1],[0,0]],[[0.4,0.4],[0.6,0.4],[0.6,0.6],[0.4,0.6],[0.4,0.4]]]"
    df = spark.createDataFrame([("Polygon", square)], "geometry_type string, coordinates string").select(
        parse_boundary("geometry_type", "coordinates").alias("boundary")
    )
    area = df.select(boundary_area("boundary")).first()[0]
    assert abs(area - (1.0 - 0.04)) < 1e-12
    points = [(0.2, 0.2, True), (0.5, 0.5, False), (1.0001, 0.5, True), (1.001, 0.5, False), (0.5, 0.59995, True)]
    pts = spark.createDataFrame(points, "lon double, lat double, expected boolean").withColumn(
        "boundary", parse_boundary(F.lit("Polygon"), F.lit(square))
    )
    got = [
        (r.expected, r.hit)
        for r in pts.select("expected", point_matches_boundary("boundary", "lon", "lat", 0.0002).alias("hit")).collect()
    ]
    assert all(expected == hit for expected, hit in got)
