"""Checks of the stored mart: a repeated key would multiply readings in a dashboard join, a broken link lose them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart.plans.warehouse import Warehouse
from flowmart.sources.csv_mart import export_mart_csv

UNIQUE_KEYS = {
    "dim_date": ["date_id"],
    "dim_hour": ["hour_id"],
    "dim_weather": ["weather_id"],
    "dim_district": ["district_id"],
    "dim_station": ["station_id"],
    "fact_reading": ["date_id", "hour_id", "station_id"],
}
LINKS = [
    ("fact_reading", "date_id", "dim_date"),
    ("fact_reading", "hour_id", "dim_hour"),
    ("fact_reading", "station_id", "dim_station"),
    ("fact_reading", "weather_id", "dim_weather"),
    ("dim_station", "district_id", "dim_district"),
]
#: Readings may be repeated, and may lack weather; counters may lie in no district.
MAY_REPEAT = ["fact_reading"]
MAY_BE_NULL = ["weather_id", "district_id"]


class InvalidMartError(ValueError):
    """The mart's keys or links do not hold."""


def _summary(groups: DataFrame, kind: str, table: str, keys: list) -> DataFrame:
    """One check's row from its groups of rows (n, has_null, failed)."""
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return groups.agg(
        count(F.lit(True)).alias("n_rows"), count(F.col("has_null")).alias("n_null"), count(F.col("failed")).alias("n_failed")
    ).select(F.lit(kind).alias("check_type"), F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "n_rows", "n_null", "n_failed")


def check_mart(warehouse: Warehouse) -> DataFrame:
    """One row per check: the table's rows, those with a null key, and those that fail.

    'unique' fails rows that share a whole key, 'link' rows whose key is not in the
    dimension it points to.  Rows are counted per key first, so a key that many
    readings share is one row of the join.
    """
    read = lambda name: warehouse.read("mart", name)
    checks = []
    for table, keys in UNIQUE_KEYS.items():
        has_null = reduce(lambda a, b: a | b, [F.col(key).isNull() for key in keys])
        # Whole keys hardly repeat: counting them before equal ones are together would only fill the tasks' memory.
        groups = read(table).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("has_null", has_null)
        checks.append(_summary(groups.withColumn("failed", ~F.col("has_null") & (F.col("n") > 1)), "unique", table, keys))
    for table, key, dimension in LINKS:
        members = read(dimension).select(key, F.lit(True).alias("found")).distinct()
        groups = read(table).groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(members, key, "left")
        groups = groups.withColumn("has_null", F.col(key).isNull())
        checks.append(_summary(groups.withColumn("failed", ~F.col("has_null") & F.col("found").isNull()), "link", table, [key]))
    return reduce(DataFrame.unionByName, checks)


def export_if_valid(warehouse: Warehouse, target: str) -> DataFrame:
    """Export the mart as CSV once every check holds; returns the checks.

    A fault raises :class:`InvalidMartError` before the earlier export is touched.
    """
    checks = warehouse.replace(check_mart(warehouse), "audit", "mart_checks")
    repeats = (F.col("n_failed") > 0) & ~((F.col("check_type") == "unique") & F.col("table_name").isin(MAY_REPEAT))
    nulls = (F.col("n_null") > 0) & ~F.col("key_columns").isin(MAY_BE_NULL)
    # A dimension's own key is never null, although links to it may be.
    nulls = nulls | ((F.col("n_null") > 0) & (F.col("check_type") == "unique"))
    faults = checks.where(repeats | nulls).collect()
    if faults:
        raise InvalidMartError("; ".join("{0} {1} ({2})".format(f.check_type, f.table_name, f.key_columns) for f in faults))
    export_mart_csv(warehouse, target)
    return checks
