"""Raw feeds: declared schemas, readers and landing writers.

Feeds are read with declared types, never inferred, and every declared
column must be present.  Parquet, tab-separated text (the counter export),
comma-separated text (the flattened weather file) and JSON (district
outlines) are accepted.
"""

import csv
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmart.session import open_partitions

COUNTER_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("colonnina", T.StringType()),
        T.StructField("direzione_centro", T.LongType()),
        T.StructField("direzione_periferia", T.LongType()),
        T.StructField("totale", T.LongType()),
        T.StructField("geo_point_2d", T.StringType()),
        T.StructField("load_batch", T.IntegerType()),
    ]
)

WEATHER_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("apparent_temperature", T.DoubleType()),
        T.StructField("weather_code", T.LongType()),
    ]
)

DISTRICT_BOUNDARIES_SCHEMA = T.StructType(
    [
        T.StructField("quartiere", T.StringType()),
        T.StructField(
            "geo_point_2d",
            T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
        ),
        T.StructField(
            "geo_shape",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField(
                        "geometry",
                        T.StructType(
                            [
                                T.StructField("type", T.StringType()),
                                # Coordinates stay text so Polygon and MultiPolygon share a type.
                                T.StructField("coordinates", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

WEATHER_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("apparent_temperature", T.ArrayType(T.DoubleType())),
                    T.StructField("weather_code", T.ArrayType(T.LongType())),
                ]
            ),
        ),
    ]
)


# How published text exports are written: quotes inside quoted fields are doubled.
EXPORT_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "FAILFAST"}

# Local files are named with one or three slashes after the scheme.
LOCAL_PREFIX = ("^file:/+", "file:/")


class MissingColumnError(ValueError):
    """A feed lacks a declared column."""


class MissingSourceError(FileNotFoundError):
    """A source file is not there."""


def _check_columns(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> None:
    # Parquet footers carry the file schema; reading them is metadata only.
    if fmt != "parquet":
        return
    present = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError("{0} lacks declared columns {1}".format(path, missing))


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str, **options) -> DataFrame:
    _check_columns(spark, path, fmt, schema)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt in ("csv", "tsv"):
        reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False)
        reader = reader.option("sep", "\t" if fmt == "tsv" else ",").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm[:ss]")
        return reader.options(**options).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).option("multiLine", True).options(**options).json(path)
    raise ValueError("unknown format " + fmt)


def _text_files(spark: SparkSession, path: str) -> list:
    """The data files that a path, folder or pattern names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status for status in fs.globStatus(hadoop_path(path)) or []]
    found = [inner for status in found for inner in (fs.listStatus(status.getPath()) if status.isDirectory() else [status])]
    files = [status.getPath() for status in found if status.isFile() and status.getPath().getName()[0] not in "_."]
    if not files:
        raise MissingSourceError("no files at " + path)
    return files


def _header(spark: SparkSession, file, sep: str) -> tuple:
    """Column names in the first line of a text file, which may be compressed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stream = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    stream = codec.createInputStream(stream) if codec else stream
    line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    stream.close()
    return tuple(next(csv.reader([(line or "").lstrip("\ufeff")], delimiter=sep), ()))


def read_counter_readings(spark: SparkSession, path: str, fmt: str = "parquet", load_batch: int = None) -> DataFrame:
    """Counter export: one row per delivered reading, exactly as delivered.

    Text exports carry no arrival batch, so ``load_batch`` gives it; see
    :func:`read_counter_exports`.
    """
    if fmt not in ("csv", "tsv"):
        return _read(spark, path, COUNTER_READINGS_SCHEMA, fmt)
    return read_counter_exports(spark, {load_batch: path}, "\t" if fmt == "tsv" else ",")


def read_counter_exports(spark: SparkSession, exports: dict, sep: str = "\t") -> DataFrame:
    """The published text exports of several arrival batches, given as {batch number: path}.

    Columns are matched by name, each file by its own header, since their order differs
    between deliveries; further columns are left out.  A batch number of None is read from
    the files.  Fields may be quoted and then hold tabs, doubled quotes and line breaks,
    so a file is read by one task, compressed (such as ``.gz``) or not.  Empty fields are null, and a count that is no number
    stops the read.
    """
    files = [(file, batch) for batch, path in exports.items() for file in _text_files(spark, path)]
    by_header = {}
    for file, batch in files:
        by_header.setdefault((_header(spark, file, sep), batch is None), []).append(file.toString())
    declared = {f.name: f.dataType for f in COUNTER_READINGS_SCHEMA.fields}
    # One row per file that was just listed here.
    batches = [(re.sub(*LOCAL_PREFIX, file.toUri().toString()), batch) for file, batch in files]
    batches = F.broadcast(spark.createDataFrame(batches, "file string, given_batch int"))
    parts = []
    for (names, own_batch), paths in by_header.items():
        missing = [name for name in declared if name not in names and (own_batch or name != "load_batch")]
        if missing:
            raise MissingColumnError("{0} lacks declared columns {1}".format(paths[0], missing))
        schema = T.StructType([T.StructField(name, declared.get(name, T.StringType())) for name in names])
        rows = spark.read.schema(schema).options(**EXPORT_OPTIONS, sep=sep).csv(paths)
        if not own_batch:
            file = F.regexp_replace("_metadata.file_path", *LOCAL_PREFIX)
            rows = rows.withColumn("file", file).drop("load_batch").join(batches, "file")
            rows = rows.withColumnRenamed("given_batch", "load_batch")
        text = [name for name, kind in declared.items() if isinstance(kind, T.StringType)]
        parts.append(rows.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in text}).select(*declared))
    return reduce(DataFrame.unionByName, parts)


def read_weather_hourly(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Flattened hourly weather; ``time`` is a zone-less wall-clock timestamp."""
    return _read(spark, path, WEATHER_HOURLY_SCHEMA, fmt)


def read_district_boundaries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """District outline records with their nested GeoJSON feature."""
    return _read(spark, path, DISTRICT_BOUNDARIES_SCHEMA, fmt)


def read_weather_payloads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw hourly weather API responses, one per location and month."""
    return _read(spark, path, WEATHER_PAYLOADS_SCHEMA, fmt)


@dataclass(frozen=True)
class RawTables:
    """Locations of the four raw feeds, as ``<folder>/<name>.parquet``."""

    folder: str

    def path(self, name: str) -> str:
        return "{0}/{1}.parquet".format(self.folder.rstrip("/"), name)

    def readings(self, spark: SparkSession) -> DataFrame:
        return read_counter_readings(spark, self.path("counter_readings"))

    def weather(self, spark: SparkSession) -> DataFrame:
        return read_weather_hourly(spark, self.path("weather_hourly"))

    def districts(self, spark: SparkSession) -> DataFrame:
        return read_district_boundaries(spark, self.path("district_boundaries"))

    def payloads(self, spark: SparkSession) -> DataFrame:
        return read_weather_payloads(spark, self.path("weather_payloads"))


def ingest_counter_readings(readings: DataFrame, target: str) -> None:
    """Land readings into a raw table partitioned by ``load_batch``.

    Only the batches present in ``readings`` are replaced (dynamic partition
    overwrite), so landing a batch twice leaves the table unchanged and never
    touches other batches.
    """
    with open_partitions(readings.sparkSession):
        (
            readings.select(*[F.col(f.name) for f in COUNTER_READINGS_SCHEMA.fields])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch")
            .parquet(target)
        )


def ingest_weather_hourly(weather: DataFrame, target: str) -> None:
    """Replace the raw weather table whole."""
    weather.select(*[F.col(f.name) for f in WEATHER_HOURLY_SCHEMA.fields]).write.mode("overwrite").parquet(target)


def flatten_districts(districts: DataFrame) -> DataFrame:
    """District records as flat columns; the coordinates stay text."""
    return districts.select(
        F.col("quartiere").alias("district"),
        F.col("geo_point_2d.lon").alias("centre_lon"),
        F.col("geo_point_2d.lat").alias("centre_lat"),
        F.col("geo_shape.geometry.type").alias("geometry_type"),
        F.col("geo_shape.geometry.coordinates").alias("coordinates"),
    )


def ingest_district_boundaries(districts: DataFrame, target: str) -> None:
    """Replace the raw districts table whole, one row per delivered record."""
    flatten_districts(districts).write.mode("overwrite").parquet(target)
