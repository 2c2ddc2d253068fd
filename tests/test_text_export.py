"""The counter export as text: columns by name, arrival batch given at landing."""

import gzip

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from flowmart.sources.raw import COUNTER_READINGS_SCHEMA, MissingColumnError, MissingSourceError, ingest_counter_readings, read_counter_exports, read_counter_readings

HEADER = ["totale", "data", "colonnina", "direzione_periferia", "direzione_centro", "geo_point_2d"]
# A made-up reading.
ROW = ["5", "2024-03-05T08:00:00+01:00", "Ponte", "2", "3", "44.5, 11.3"]
DECLARED = ["data", "colonnina", "direzione_centro", "direzione_periferia", "totale", "geo_point_2d", "load_batch"]


def write(path, header, *rows):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join("\t".join(line) + "\n" for line in (header, *rows)), newline="")


def test_tab_separated_export_in_any_column_order(spark, tmp_path):
    write(tmp_path / "export.tsv", HEADER, ROW)
    row = read_counter_readings(spark, str(tmp_path / "export.tsv"), "tsv", load_batch=7).first()
    assert (row.colonnina, row.direzione_centro, row.direzione_periferia, row.totale, row.load_batch) == ("Ponte", 3, 2, 5, 7)


def test_a_missing_column_is_named(spark, tmp_path):
    write(tmp_path / "export.tsv", HEADER[1:], ROW[1:])
    with pytest.raises(MissingColumnError, match="totale"):
        read_counter_readings(spark, str(tmp_path / "export.tsv"), "tsv", load_batch=7)
    with pytest.raises(MissingSourceError):
        read_counter_exports(spark, {1: str(tmp_path / "absent.tsv")})


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    """Files of one folder and of several batches, with made-up names that hold every special character."""
    odd = '"\tPonte ""Nuovo""\r\nlato\nest "'
    write(tmp_path / "one batch" / "a.tsv", HEADER, ROW, ["", "", odd, "", "-1", '""'])
    write(tmp_path / "one batch" / "b.tsv", ["note", *HEADER[::-1]], ["x", *ROW[::-1]])
    write(tmp_path / "c.tsv", ["﻿" + HEADER[0], *HEADER[1:]], ROW, ROW)
    found = read_counter_exports(spark, {3: str(tmp_path / "one batch"), 4: str(tmp_path / "c.tsv")})
    assert found.columns == DECLARED
    usual = (ROW[1], "Ponte", 3, 2, 5, ROW[5])
    expected = [(*usual, 3), (*usual, 3), (None, '\tPonte "Nuovo"\r\nlato\nest ', -1, None, None, None, 3), (*usual, 4), (*usual, 4)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)

    target = str(tmp_path / "landed")
    for batches in ({3: str(tmp_path / "one batch"), 4: str(tmp_path / "c.tsv")}, {4: str(tmp_path / "c.tsv")}):
        ingest_counter_readings(read_counter_exports(spark, batches), target)
        assert sorted(map(tuple, spark.read.parquet(target).select(*DECLARED).collect()), key=repr) == sorted(expected, key=repr)


def test_compressed_exports_are_read_by_their_headers(spark, tmp_path):
    for batch, header, row in ((1, HEADER, ROW), (2, HEADER[::-1], ROW[::-1])):
        write(tmp_path / "plain.tsv", header, row)
        (tmp_path / f"{batch}.tsv.gz").write_bytes(gzip.compress((tmp_path / "plain.tsv").read_bytes()))
    found = read_counter_exports(spark, {batch: str(tmp_path / f"{batch}.tsv.gz") for batch in (1, 2)})
    assert sorted(map(tuple, found.collect())) == [(ROW[1], "Ponte", 3, 2, 5, ROW[5], batch) for batch in (1, 2)]


def test_a_count_that_is_no_number_stops_the_read(spark, tmp_path):
    write(tmp_path / "export.tsv", HEADER, ["many", *ROW[1:]])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_counter_readings(spark, str(tmp_path / "export.tsv"), "tsv", load_batch=7).collect()


def test_landing_keeps_the_batches_open_instead_of_sorting(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    in_task = F.udf(lambda _: TaskContext.get().getLocalProperty(setting))
    # Made-up readings; the counter's name is the setting that its task runs with.
    rows = spark.createDataFrame([("x", "", k, k, k, None, k % 7) for k in range(100)], COUNTER_READINGS_SCHEMA)
    ingest_counter_readings(rows.withColumn("colonnina", in_task("data")), str(tmp_path / "landed"))
    landed = spark.read.parquet(str(tmp_path / "landed")).toPandas()
    assert sorted(landed["totale"]) == list(range(100)) and (landed["totale"] % 7 == landed["load_batch"]).all()
    assert all(int(count) > 0 for count in landed["colonnina"]) and spark.conf.get(setting) == before
