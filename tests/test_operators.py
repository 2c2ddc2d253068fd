"""Operators against brute-force versions on small hand-built rows and the sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from flowmart.functions.geometry import point_matches_boundary
from flowmart.operators.keys import broadcast_if_small, number_distributed, number_rows, preserve_keys
from flowmart.operators.series import outage_gaps
from flowmart.operators.spatial import within_distance_join
from flowmart.plans import clean
from flowmart.session import checkpoint_dir
from flowmart.sources.raw import RawTables

T = dt.datetime


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_preserve_keys_keeps_known_and_numbers_new_in_name_order(spark):
    existing = spark.createDataFrame([("b", 1), ("d", 7)], "station string, station_id bigint")
    members = spark.createDataFrame([("d",), ("a",), ("c",), ("b",)], "station string")
    for distributed in (True, False):
        got = dict(tuple(r) for r in preserve_keys(members, existing, "station", "station_id", distributed).collect())
        assert got == {"b": 1, "d": 7, "a": 8, "c": 9}


def test_distributed_numbering_matches_a_single_sort(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id"))
    got = {r.id: r.n for r in number_distributed(df, ["k", "id"], "n", partitions=7).collect()}
    expected = {r.id: i + 1 for i, r in enumerate(df.orderBy("k", "id").collect())}
    assert got == expected
    small = {r.id: r.n for r in number_rows(df, ["k", "id"], "n").collect()}
    assert small == expected
    big = {r.id: r.n for r in number_rows(df, ["k", "id"], "n", single_task_rows=10).collect()}
    assert big == expected


def test_broadcast_only_below_the_row_limit(spark):
    checkpoint_dir(spark)
    small = spark.range(10)
    big = spark.range(100)
    plan_small = spark.range(1000).join(broadcast_if_small(small, max_rows=50), "id")._jdf.queryExecution().optimizedPlan().toString()
    plan_big = spark.range(1000).join(broadcast_if_small(big, max_rows=50), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_big.lower()


def test_outage_gaps_count_missing_clock_hours(spark):
    hours = [T(2024, 3, 30, 20), T(2024, 3, 31, 5), T(2024, 3, 31, 6), T(2024, 4, 1, 0)]
    rows = [("a", h) for h in hours] + [("a", T(2024, 3, 31, 5)), (None, T(2024, 3, 31, 0)), ("a", T(2024, 3, 31, 6, 30))]
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz")
    got = _rows(outage_gaps(df, min_hours=6))
    # 21:00..04:00 less the spring-forward 02:00 is 7 hours; 07:00..23:00 is 17.
    assert got == [
        ("a", T(2024, 3, 30, 21), T(2024, 3, 31, 4), 7),
        ("a", T(2024, 3, 31, 7), T(2024, 3, 31, 23), 17),
    ]


def test_spatial_join_matches_every_pair_check(spark, small_folder):
    raw = RawTables(small_folder)
    districts = clean.clean_districts(raw.districts(spark))
    points = clean.clean_stations(raw.readings(spark)).select("station", "lat", "lon").distinct()
    got = _rows(within_distance_join(points, districts).select("station", "lat", "lon", "district"))
    # Brute force: every point against every outline, paired in Python.
    outline_rows = districts.select("district", "boundary").collect()
    point_rows = points.collect()
    pairs = [(p.station, p.lat, p.lon, d.district, d.boundary) for p in point_rows for d in outline_rows]
    schema = "station string, lat double, lon double, district string, boundary " + districts.schema["boundary"].dataType.simpleString()
    checked = spark.createDataFrame(pairs, schema).where(point_matches_boundary("boundary", "lon", "lat", 0.0002))
    hits = {(r.station, r.lat, r.lon, r.district) for r in checked.collect()}
    expected = set(hits)
    for p in point_rows:
        if not any(h[:3] == (p.station, p.lat, p.lon) for h in hits):
            expected.add((p.station, p.lat, p.lon, None))
    assert set(got) == expected
    assert len(got) == len(expected)
