"""The whole warehouse run: from the source files as published to the exported mart."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart.plans import reports
from flowmart.plans.warehouse import MART_TABLES, ODS_TABLES, Warehouse, full_refresh
from flowmart.sources.csv_mart import export_mart_csv
from flowmart.sources.raw import read_counter_exports, read_district_boundaries, read_weather_hourly


@dataclass(frozen=True)
class SourceFiles:
    """Where the published files are: counter exports by arrival batch, weather as CSV, districts as JSON."""

    readings: dict
    weather: str
    districts: str


def land_source_files(warehouse: Warehouse, sources: SourceFiles) -> dict:
    """Replace the three raw tables by the source files' content; return them as stored.

    All sources are found and their columns checked before the first table is
    replaced, so a missing or misnamed file leaves the warehouse as it was.
    """
    spark = warehouse.spark
    readings = read_counter_exports(spark, sources.readings)
    weather = read_weather_hourly(spark, sources.weather, "csv")
    districts = read_district_boundaries(spark, sources.districts, "json")
    # Opening the small sources finds wrong headers, which Spark reports only when it reads.
    for source in (weather, districts):
        source.first()
    # A task reads whole files, each of one batch.
    return {
        "readings": warehouse.replace(readings, "raw", "readings", ["load_batch"], gathered=True),
        "weather": warehouse.replace(weather, "raw", "weather"),
        "districts": warehouse.replace(districts, "raw", "districts"),
    }


def refresh_from_files(warehouse: Warehouse, sources: SourceFiles, export_folder: str, run_ts=None) -> DataFrame:
    """Land the source files, rebuild the cleaned layer and the mart, audit them and export the mart as CSV.

    The audits are stored as ``audit/station_activity`` and ``audit/data_coverage``.
    Returns (stage, table_name, n_rows): the rows of each landed, cleaned and mart
    table as stored, and the records in each table's exported files.
    """
    landed = land_source_files(warehouse, sources)
    full_refresh(warehouse, landed["readings"], landed["weather"], landed["districts"], run_ts)
    facts = warehouse.read("ods", "readings").where(F.col("station").isNotNull())
    warehouse.replace(reports.station_activity(facts), "audit", "station_activity")
    warehouse.replace(reports.data_coverage(facts), "audit", "data_coverage")
    exported = export_mart_csv(warehouse, export_folder)

    stored = {("landed", name): table for name, table in landed.items()}
    stored |= {("cleaned", name): warehouse.read("ods", name) for name in ODS_TABLES}
    stored |= {("mart", name): warehouse.read("mart", name) for name in MART_TABLES}
    counts = [
        table.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "n_rows")
        for (stage, name), table in stored.items()
    ]
    return reduce(DataFrame.unionByName, [*counts, exported.select(F.lit("exported").alias("stage"), "table_name", "n_rows")])
