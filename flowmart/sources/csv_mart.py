"""Comma-separated export of the mart and its typed reload.

Each mart table goes to its own folder with a header line, double-quote
quoting and escaping, timestamps as ``yyyy-MM-dd HH:mm:ss`` and nulls as
empty fields.  Outlines travel as WKT text because CSV cannot hold arrays.
White space is kept exactly: counter names may end in a space.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmart.plans import mart

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


EXPORT_SCHEMAS = {
    "dim_date": _schema(
        ("date_id", _L), ("date", T.DateType()), ("year", _I), ("month", _I), ("day", _I), ("is_weekend", _I), ("is_holiday", _I)
    ),
    "dim_hour": _schema(("hour_id", _L), ("hour", _I), ("hour_band", _S)),
    "dim_weather": _schema(
        ("weather_id", _L),
        ("ts", T.TimestampNTZType()),
        ("temperature", T.DecimalType(10, 2)),
        ("apparent_temperature", T.DecimalType(10, 2)),
        ("weather_code", _I),
        ("description", _S),
        ("temperature_band", _S),
    ),
    "dim_district": _schema(
        ("district_id", _L), ("district", _S), ("centre_lat", _D), ("centre_lon", _D), ("area", _D), ("boundary_wkt", _S)
    ),
    "dim_station": _schema(("station_id", _L), ("station", _S), ("lat", _D), ("lon", _D), ("district_id", _L)),
    "fact_reading": _schema(*[(c, _L) for c in mart.FACT_COLUMNS]),
}


def _stored(warehouse, name) -> DataFrame:
    return warehouse.read("mart", name).select(*[f.name for f in EXPORT_SCHEMAS[name].fields])


def export_mart_csv(warehouse, target: str) -> DataFrame:
    """Write the six mart tables as CSV folders, replacing earlier exports.

    Returns (table_name, n_rows) with the data lines found in each folder.
    """
    spark = warehouse.spark
    parts = []
    for name in EXPORT_SCHEMAS:
        folder = "{0}/{1}".format(target.rstrip("/"), name)
        _stored(warehouse, name).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
        lines = spark.read.options(**CSV_OPTIONS).schema(EXPORT_SCHEMAS[name]).csv(folder)
        parts.append(lines.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_mart_csv(spark, source: str, name: str) -> DataFrame:
    """One exported mart table read back with its declared types."""
    folder = "{0}/{1}".format(source.rstrip("/"), name)
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(EXPORT_SCHEMAS[name]).csv(folder)


def compare_reloaded(warehouse, source: str) -> DataFrame:
    """Rows read back per table and rows with no equal stored row (multiset difference).

    Each side is read once.  Rows are compared once equal ones are together, since hardly
    any are equal before and counting them there would only fill the tasks' memory.
    """
    parts = []
    for name in EXPORT_SCHEMAS:
        reloaded = read_mart_csv(warehouse.spark, source, name)
        stored = _stored(warehouse, name)
        both = reloaded.withColumn("_read", F.lit(True)).unionByName(stored.withColumn("_read", F.lit(False)))
        alike = both.repartition(*stored.columns).groupBy(*stored.columns).agg(
            F.count_if("_read").alias("r"), F.count_if(~F.col("_read")).alias("s")
        )
        counts = alike.agg(
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.greatest(F.col("r") - F.col("s"), F.lit(0))), F.lit(0)).cast("bigint").alias("n_mismatched"),
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "n_rows", "n_mismatched"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
