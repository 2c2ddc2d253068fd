"""Analyses of the whole history go through the readings once."""

import datetime as dt

import pytest

from flowmart import jobs
from flowmart.operators import series
from flowmart.plans import clean, quality, validation
from flowmart.plans.warehouse import Warehouse
from flowmart.sources import csv_mart
from flowmart.sources.raw import COUNTER_READINGS_SCHEMA

SCHEMA = "station string, ts timestamp_ntz, date date, hour int, total bigint"


def hours(station, first, totals):
    """Hourly readings from ``first`` on; None leaves the hour out."""
    times = [first + dt.timedelta(hours=k) for k in range(len(totals))]
    return [(station, t, t.date(), t.hour, total) for t, total in zip(times, totals) if total is not None]


@pytest.fixture
def counted(spark):
    """Passes a table on and counts the rows that are read from it."""
    read = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return (lambda df: df.mapInArrow(counting, df.schema)), read


@pytest.fixture
def readings(spark):
    days = [k % 24 + k // 24 for k in range(24 * 10)]
    days[30:33] = [None] * 3
    return spark.createDataFrame(hours("a", dt.datetime(2025, 3, 26), days) + hours("b", dt.datetime(2025, 3, 27, 5), days[::-1]), SCHEMA)


def test_missing_hours_are_filled_in_one_pass(counted, readings):
    through, read = counted
    filled = {(r.station, r.ts): (r.total, r.imputed) for r in series.impute_missing_hours(through(readings)).collect()}
    assert read.value == readings.count()
    given = readings.collect()
    assert all(filled[r.station, r.ts] == (r.total, False) for r in given)
    # Counter a lacks three hours and the clock hour that the change to summer time leaves out.
    own = {t: v for (name, t), v in filled.items() if name == "a" and v[1]}
    assert sorted(own) == [dt.datetime(2025, 3, 27, h) for h in (6, 7, 8)]
    alike = [r.total for r in given if r.station == "a" and r.hour == 7 and r.date.weekday() < 5]
    assert own[dt.datetime(2025, 3, 27, 7)][0] == int(sum(alike) / len(alike) + 0.5)


def test_usual_levels_are_found_in_one_pass(counted, readings):
    through, read = counted
    found = series.anomaly_flags(through(readings)).where("station = 'a' AND hour(ts) = 12 AND weekday(ts) < 5").orderBy("ts").collect()
    assert read.value == readings.count()
    totals = [r.total for r in found]
    middle = sorted(totals)[len(totals) // 2] if len(totals) % 2 else sum(sorted(totals)[len(totals) // 2 - 1 : len(totals) // 2 + 1]) / 2
    assert {r.med for r in found} == {middle}


def test_repeated_rows_are_counted_where_they_meet(spark):
    row = ("2025-01-02T08:00:00+01:00", "Alba", 1, 2, 3, None, 1)
    raw = spark.createDataFrame([row, row, (*row[:6], 2)], COUNTER_READINGS_SCHEMA)
    found = quality.exact_duplicate_readings(raw)
    assert [tuple(r) for r in found.collect()] == [(*row, 2)]
    # Nothing is counted below the exchange, where hardly any rows are equal.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate")


def test_exported_rows_are_read_back_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for name, schema in csv_mart.EXPORT_SCHEMAS.items():
        rows = [(1, 2, 3, None, 5, 6, 11)] * 3 + [(1, 2, 4, 9, 0, 0, 0)] if name == "fact_reading" else []
        warehouse.replace(spark.createDataFrame(rows, schema), "mart", name)
    csv_mart.export_mart_csv(warehouse, str(tmp_path / "export"))
    # One of three equal rows and a row that the export does not hold.
    changed = [(1, 2, 3, None, 5, 6, 11)] * 2 + [(1, 2, 4, 9, 0, 0, 1)]
    warehouse.replace(spark.createDataFrame(changed, csv_mart.EXPORT_SCHEMAS["fact_reading"]), "mart", "fact_reading")
    compared = csv_mart.compare_reloaded(warehouse, str(tmp_path / "export"))
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == len(csv_mart.EXPORT_SCHEMAS)
    found = {r.table_name: (r.n_rows, r.n_mismatched) for r in compared.collect()}
    assert found.pop("fact_reading") == (4, 2) and set(found.values()) == {(0, 0)}


def test_whole_keys_are_counted_where_they_meet(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for name, schema in csv_mart.EXPORT_SCHEMAS.items():
        warehouse.replace(spark.createDataFrame([], schema), "mart", name)
    plan = validation.check_mart(warehouse)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and plan.count("REPARTITION_BY_COL") == len(validation.UNIQUE_KEYS)


@pytest.fixture
def deliveries(spark):
    """Made-up readings: a corrected hour, a repeated row, rows without counter or time, and several problems."""
    rows = [
        ("2025-01-02T08:00:00+01:00", "Alba", 1, 2, 3, "0.5, 0.5", 1),
        ("2025-01-02T08:00:00+01:00", "Alba", 4, 2, 6, "0.5, 0.5", 2),
        ("2025-01-02T08:00:00+01:00", "Alba", 4, 2, 6, "0.5, 0.5", 2),
        ("2024-07-02 09:15:00", None, -1, None, 3, "", 1),
        (None, "Lago ", 1, 1, 5, None, 2),
        ("soon", "Lago", 1, 1, 2, "5, 5", 3),
    ]
    return spark.createDataFrame(rows, COUNTER_READINGS_SCHEMA)


def test_problems_are_counted_without_a_row_for_each(deliveries):
    counted = quality.batch_quality(deliveries)
    expected = {(batch, "all"): n for batch, n in ((1, 2), (2, 3), (3, 1))}
    for row in quality.quarantine_invalid_readings(deliveries)[0].collect():
        for problem in row.problems:
            expected[row.load_batch, problem] = expected.get((row.load_batch, problem), 0) + 1
    assert {(r.load_batch, r.problem): r.n_rows for r in counted.collect()} == expected and len(expected) > 10
    assert "Generate" not in counted._jdf.queryExecution().executedPlan().toString()


def test_readings_by_time_are_the_latest_ones_moved_without_date_and_hour(deliveries):
    parsed = clean.parse_readings(deliveries)
    by_time, usual = clean.keep_latest_by_time(parsed), clean.keep_latest_batch(parsed)
    assert by_time.columns == usual.columns and sorted(map(repr, by_time.collect())) == sorted(map(repr, usual.collect()))
    moved = by_time._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert len(moved) == 2 and " AS date" in moved[0] and " AS date" not in moved[1]


def test_the_dashboard_extract_is_stored_where_its_readings_are(spark, small_folder, monkeypatch):
    plans = []
    replace = Warehouse.replace

    def noting(warehouse, df, layer, name, partition_by=None, gathered=False):
        plans.append((df._jdf.queryExecution().executedPlan().toString(), gathered))
        return replace(warehouse, df, layer, name, partition_by, gathered)

    monkeypatch.setattr(Warehouse, "replace", noting)
    stored = jobs.build_dashboard_extract_job(spark, small_folder)
    [(plan, gathered)] = plans
    # The readings move once, by time.
    assert gathered and plan.count("Exchange rangepartitioning(ts") == 1 and "Exchange hashpartitioning(ts" not in plan
    assert stored.count() == jobs.audit_row_counts_job(spark, small_folder).where("table_name = 'fact_reading'").first().n_rows
