"""The run from published source files to the exported mart, on a made-up city."""

import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flowmart.plans.refresh import SourceFiles, land_source_files, refresh_from_files
from flowmart.plans.validation import InvalidMartError, check_mart, export_if_valid
from flowmart.plans.warehouse import MART_TABLES, ODS_TABLES, Warehouse
from flowmart.sources.csv_mart import read_mart_csv
from flowmart.sources.raw import MissingColumnError, MissingSourceError

COLUMNS = ["data", "colonnina", "direzione_centro", "direzione_periferia", "totale", "geo_point_2d"]


@pytest.fixture
def sources(tmp_path):
    def readings(name, order, *rows):
        lines = [order, *([row[COLUMNS.index(column)] for column in order] for row in rows)]
        (tmp_path / name).write_text("".join("\t".join(line) + "\n" for line in lines))
        return str(tmp_path / name)

    one = readings("1.tsv", COLUMNS, ["2025-01-02T08:00:00+01:00", "Alba", "1", "2", "3", "0.5, 0.5"], ["", "Alba", "", "", "", ""])
    two = readings("2.tsv", COLUMNS[::-1], ["2025-01-02T08:00:00+01:00", "Alba", "5", "2", "7", "0.5, 0.5"], ["2025-01-02T09:00:00+01:00", "Lago", "1", "1", "2", "5, 5"])
    (tmp_path / "weather.csv").write_text("time,temperature_2m,apparent_temperature,weather_code\n2025-01-02T08:00,4.5,,61\n")
    shape = {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": "[[[0,0],[1,0],[1,1],[0,1],[0,0]]]"}}
    record = {"quartiere": "Nord", "geo_point_2d": {"lon": 0.5, "lat": 0.5}, "geo_shape": shape}
    (tmp_path / "districts.json").write_text(json.dumps([record, record, {**record, "quartiere": "Sud", "geo_point_2d": None}]))
    return SourceFiles({1: one, 2: two}, str(tmp_path / "weather.csv"), str(tmp_path / "districts.json"))


def test_landed_files_are_stored_where_they_are_read(spark, sources, tmp_path, monkeypatch):
    plans = {}
    write = DataFrameWriter.parquet

    def noting(writer, path, *args, **options):
        plans[path.split("/")[-2]] = writer._df._jdf.queryExecution().optimizedPlan().toString()
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    landed = land_source_files(Warehouse(spark, str(tmp_path / "warehouse")), sources)
    assert "Repartition" not in plans["readings"] and landed["readings"].count() == 4


def test_refresh_from_source_files(spark, sources, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    export = str(tmp_path / "export")
    counts = {(r.stage, r.table_name): r.n_rows for r in refresh_from_files(warehouse, sources, export).collect()}
    mart = dict(zip(MART_TABLES, (1, 2, 1, 2, 2, 2)))
    assert counts == {
        **{("landed", name): n for name, n in (("readings", 4), ("weather", 1), ("districts", 3))},
        **{("cleaned", name): n for name, n in zip(ODS_TABLES, (2, 1, 2, 2))},
        **{(stage, name): n for stage in ("mart", "exported") for name, n in mart.items()},
    }
    facts = read_mart_csv(spark, export, "fact_reading").collect()
    assert sorted((r.station_id, r.weather_id, r.total) for r in facts if r.weather_id) == [(1, 1, 7)]
    assert {(r.station, r.n_rows) for r in warehouse.read("audit", "station_activity").collect()} == {("Alba", 1), ("Lago", 1)}
    assert warehouse.read("audit", "data_coverage").first().n_rows == 2

    # Neither a missing file nor a misnamed column replaces any table.
    (tmp_path / "bad.csv").write_text("when,temperature_2m,apparent_temperature,weather_code\n2025-01-02T08:00,4.5,4,61\n")
    (tmp_path / "bad.tsv").write_text("data\tcolonnina\n")
    bad = [
        (SourceFiles({**sources.readings, 3: str(tmp_path / "absent.tsv")}, sources.weather, sources.districts), MissingSourceError),
        (SourceFiles({3: str(tmp_path / "bad.tsv")}, sources.weather, sources.districts), MissingColumnError),
        (SourceFiles(sources.readings, str(tmp_path / "bad.csv"), sources.districts), Exception),
        (SourceFiles(sources.readings, sources.weather, str(tmp_path / "absent.json")), Exception),
    ]
    before = sorted(str(path) for path in (tmp_path / "warehouse").rglob("*"))
    for files, error in bad:
        with pytest.raises(error):
            refresh_from_files(warehouse, files, export)
    assert sorted(str(path) for path in (tmp_path / "warehouse").rglob("*")) == before


def test_a_mart_with_faults_is_not_exported(spark, sources, tmp_path):
    warehouse, export = Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "export")
    refresh_from_files(warehouse, sources, export)
    checks = {(r.check_type, r.table_name, r.key_columns): tuple(r)[3:] for r in export_if_valid(warehouse, export).collect()}
    assert len(checks) == 11 and not any(failed for _, _, failed in checks.values())
    assert checks["link", "fact_reading", "weather_id"] == (2, 1, 0) and checks["link", "dim_station", "district_id"] == (2, 1, 0)

    facts, stations = warehouse.read("mart", "fact_reading"), warehouse.read("mart", "dim_station")
    exported = sorted((str(path), path.stat().st_mtime_ns) for path in (tmp_path / "export").rglob("*"))
    # Repeated readings are fine; a repeated counter and a reading of an unknown hour are not.
    warehouse.replace(facts.union(facts), "mart", "fact_reading")
    found = {(r.check_type, r.table_name): r.n_failed for r in check_mart(warehouse).where("check_type = 'unique'").collect()}
    assert found["unique", "fact_reading"] == 4
    for name, table, message in (
        ("dim_station", stations.union(stations.limit(1)), "unique dim_station"),
        ("fact_reading", facts.withColumn("hour_id", F.lit(99).cast("bigint")), r"link fact_reading \(hour_id\)"),
        ("fact_reading", facts.withColumn("date_id", F.lit(None).cast("bigint")), r"link fact_reading \(date_id\)"),
    ):
        earlier = warehouse.read("mart", name)
        warehouse.replace(table, "mart", name)
        with pytest.raises(InvalidMartError, match=message):
            export_if_valid(warehouse, export)
        warehouse.replace(earlier, "mart", name)
    assert sorted((str(path), path.stat().st_mtime_ns) for path in (tmp_path / "export").rglob("*")) == exported


def test_gathered_rows_are_written_by_the_tasks_that_hold_them(spark, tmp_path):
    rows = spark.range(0, 100, 1, 4).select("id", F.floor(F.col("id") / 50).cast("int").alias("load_batch"))
    stored = Warehouse(spark, str(tmp_path)).replace(rows, "ods", "numbers", ["load_batch"], gathered=True)
    assert len(stored.inputFiles()) == 4
    assert sorted(map(tuple, stored.select("id", "load_batch").collect())) == [(n, n // 50) for n in range(100)]
