"""Incremental folds of arrival batches against a brute-force replay of the rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from flowmart.plans import warehouse
from flowmart.sources.raw import RawTables

T = dt.datetime


def _text(ts):
    return ts.strftime("%Y-%m-%dT%H:%M:%S+01:00")


def test_a_fold_stopped_at_every_write_ends_as_if_undisturbed(spark, small_folder, tmp_path, monkeypatch):
    raw = RawTables(small_folder)
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    schema = "data string, colonnina string, direzione_centro bigint, direzione_periferia bigint, totale bigint, geo_point_2d string, load_batch int"
    # Made-up readings: the second batch brings a new counter, a moved one and a row without a name.
    first = [(_text(T(2024, 1, 1, h)), s, 1, 1, 2, "44.49, 11.34", 1) for h, s in ((0, "b"), (1, "c"))]
    second = [
        (_text(T(2024, 1, 2, h)), s, 1, 1, 2, at, 2)
        for h, s, at in ((2, "a", "44.49, 11.34"), (3, "b", "44.50, 11.35"), (4, None, "44.49, 11.34"))
    ]
    batches = {1: spark.createDataFrame(first, schema), 2: spark.createDataFrame(second, schema)}
    weather = raw.weather(spark).where("time >= '2024-01-01' and time < '2024-01-03'")

    def fold(store, batch):
        return warehouse.incremental_refresh(store, batches[batch], weather, raw.districts(spark), batch, T(2026, 1, batch))

    calm, stopped = (warehouse.Warehouse(spark, str(tmp_path / name)) for name in ("calm", "stopped"))
    assert fold(calm, 1) and fold(calm, 2) and fold(stopped, 1)

    interruptions, applied = 0, False
    while not applied:
        with monkeypatch.context() as broken:
            writes = []
            for name in ("put", "replace", "record_run"):
                write = getattr(warehouse.Warehouse, name)

                def limited(*args, write=write):
                    if len(writes) == interruptions:
                        raise InterruptedError
                    writes.append(args)
                    return write(*args)

                broken.setattr(warehouse.Warehouse, name, limited)
            try:
                applied = fold(stopped, 2)
            except InterruptedError:
                interruptions += 1
    assert interruptions >= 10
    assert not fold(stopped, 2)

    assert calm.read("ods", "readings").count() == 5
    assert calm.read("mart", "fact_reading").count() == 4
    assert {r.station: r.station_id for r in calm.read("mart", "dim_station").collect()} == {"b": 1, "c": 2, "a": 3}
    tables = [("ods", n) for n in warehouse.ODS_TABLES] + [("mart", n) for n in warehouse.MART_TABLES]
    for layer, name in tables:
        rows = [sorted(map(repr, w.read(layer, name).collect())) for w in (calm, stopped)]
        assert rows[0] == rows[1], name


def test_members_are_numbered_after_a_first_batch_outside_the_window(spark, small_folder, tmp_path):
    raw = RawTables(small_folder)
    schema = "data string, colonnina string, direzione_centro bigint, direzione_periferia bigint, totale bigint, geo_point_2d string, load_batch int"
    # Made-up readings: nothing of the first batch lies in the reporting window.
    rows = [(_text(ts), "a", 1, 1, 2, "44.49, 11.34", batch) for ts, batch in ((T(2030, 1, 1), 1), (T(2024, 1, 1, 5), 2))]
    readings = spark.createDataFrame(rows, schema)
    weather = raw.weather(spark).where("time >= '2024-01-01' and time < '2024-01-02'")
    store = warehouse.Warehouse(spark, str(tmp_path / "store"))
    for batch in (1, 2):
        warehouse.incremental_refresh(store, readings.where(F.col("load_batch") == batch), weather, raw.districts(spark), batch, T(2026, 1, batch))
    fact = store.read("mart", "fact_reading").select("date_id", "hour_id", "station_id").collect()
    assert [tuple(row) for row in fact] == [(1, 1, 1)]


def test_a_failed_replacement_leaves_the_earlier_table(spark, tmp_path):
    store = warehouse.Warehouse(spark, str(tmp_path))
    store.replace(spark.range(3), "ods", "numbers")
    with pytest.raises(Exception, match="stop here"):
        store.replace(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop here")))), "ods", "numbers")
    assert store.read("ods", "numbers").count() == 3
    assert store.replace(spark.range(4), "ods", "numbers").count() == 4
