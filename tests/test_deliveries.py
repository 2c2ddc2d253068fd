"""Delivery history, counter names, local weather and district totals against plain versions of their rules."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmart.functions.time import epoch_hours, epoch_seconds, hour_start, ntz_to_instant
from flowmart.operators.spatial import nearest_site_join
from flowmart.plans import clean, quality, reports
from flowmart.sources.raw import COUNTER_READINGS_SCHEMA

COUNTS = ["inbound", "outbound", "total"]


@pytest.fixture(scope="module")
def feed():
    """Made-up readings of four batches in which many counter-hours arrive again, with nulls and copies."""
    random = np.random.default_rng(3)
    rows = []
    for batch in (1, 2, 4, 7):
        for _ in range(60):
            ts = dt.datetime(2024, 1, 31, 20) + dt.timedelta(minutes=30 * int(random.integers(0, 16)))
            name = [None, "a", "b", "c", "d"][random.integers(0, 5)]
            counts = [None if random.random() < 0.3 else int(random.integers(0, 9)) for _ in COUNTS]
            rows += [(ts.isoformat(), name, *counts, "1, 1", batch)] * int(random.integers(1, 3))
    return rows


def summed(rows, key):
    """Per key: sums that skip nulls and are null if all are, and the number of rows."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return {
        k: (*[sum(v) if (v := [row[c] for row in own if row[c] is not None]) else None for c in COUNTS], len(own))
        for k, own in groups.items()
    }


def test_names_that_differ_in_case_or_outer_space_are_merged(spark):
    names = ["Caffè 2 "] * 3 + ["CAFFÈ 2"] * 3 + [" caffè 2"] + ["Caffe 2"] * 9 + ["Caffè  2", "Ponte", None, None]
    rows = [(f"2024-01-01T{i:02}:00:00", name, 1, 1, 2, None, 1) for i, name in enumerate(names)]
    rows += [("2024-01-01T00:00:00", "CAFFÈ 2", 5, 5, 10, None, 2)]  # a correction under another spelling
    raw = spark.createDataFrame(rows, COUNTER_READINGS_SCHEMA)
    variants = quality.station_name_variants(raw)
    assert sorted(map(tuple, variants.collect())) == [("CAFFÈ 2", "CAFFÈ 2", 4), ("Caffè 2 ", "CAFFÈ 2", 3), (" caffè 2", "CAFFÈ 2", 1)]
    merged = quality.merge_station_names(clean.clean_readings(raw), variants)
    effects = {r.station: tuple(r)[1:] for r in quality.merged_name_effects(merged).collect()}
    assert effects == {"CAFFÈ 2": (3, 7, 22, 1), "Caffe 2": (1, 9, 18, 0), "Caffè  2": (1, 1, 2, 0), "Ponte": (1, 1, 2, 0)}
    again = merged.where("NOT is_replaced").withColumnRenamed("station", "colonnina")
    assert quality.station_name_variants(again).count() == 0


def test_nearest_site_matches_all_pairs(spark):
    random = np.random.default_rng(5)
    points = [tuple(p) for p in random.uniform(-3, 3, (60, 2)).tolist()] + [(0.0, 0.0), (0.5, 0.0), (90.0, -170.0), (None, 1.0), (float("nan"), 1.0)]
    sites = [tuple(s) for s in random.uniform(-1, 3, (15, 2)).tolist()] + [(1.0, 0.0), (0.0, 1.0), (0.0, -1.0), (-1.0, 0.0)]
    table = spark.createDataFrame(points * 2, "lat double, lon double")
    found = nearest_site_join(table, spark.createDataFrame(sites, "site_lat double, site_lon double"), cell=0.2)
    assert found.count() == 2 * len(points) and "Nested" not in found._jdf.queryExecution().toString()
    for lat, lon, *site in found.collect():
        if lat is None or math.isnan(lat):
            assert site == [None, None]
        else:
            assert tuple(site) == min(sites, key=lambda s: (math.hypot(s[0] - lat, s[1] - lon), s))
    nowhere = nearest_site_join(table, spark.createDataFrame([], "site_lat double, site_lon double"))
    assert nowhere.where("site_lat IS NULL").count() == 2 * len(points)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Rome", "America/New_York"])
def test_clock_arithmetic_ignores_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 31, 2, 15, 9), dt.datetime(2024, 10, 27, 3), dt.datetime(1969, 12, 31, 23)]
        table = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
        rows = table.select("ts", hour_start("ts"), epoch_hours("ts"), epoch_seconds("ts"), F.unix_seconds(ntz_to_instant("ts"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for ts, start, hours, seconds, instant in rows:
        since = int((ts - dt.datetime(1970, 1, 1)).total_seconds())
        assert (start, hours, seconds, instant) == (ts.replace(minute=0, second=0), since // 3600, since, since)


def test_like_hours_are_compared_with_the_year_before(spark):
    schema = "year int, month int, hour int, station string, total bigint, is_weekend int, is_holiday int, description string, temperature_band string"
    sunny, rainy = ("Cielo Sereno", "Mite"), ("Pioggia", "Mite")
    rows = [
        (2022, 5, 8, "a", 10, 0, 0, *sunny), (2022, 5, 8, "a", 20, 0, 0, *sunny), (2023, 5, 8, "a", 30, 0, 0, *sunny), (2023, 5, 8, "a", 9, 0, 0, *rainy),
        (2023, 5, 8, "new", 99, 0, 0, *sunny), (2023, 5, 8, "a", 7, 1, 0, *sunny), (2023, 5, 8, "a", None, 0, 0, *sunny), (2023, 5, 8, "a", 5, 0, 0, None, None),
        (2025, 5, 8, "a", 50, 0, 0, *sunny),  # two years later
    ]
    assert [tuple(r) for r in reports.like_for_like_trend(spark.createDataFrame(rows, schema)).collect()] == [(2023, 1, 25.0, 30, 15.0, 100.0)]
