"""Runnable jobs: one function per warehouse query, taking (spark, folder).

``folder`` holds the raw feeds as ``counter_readings.parquet``,
``weather_hourly.parquet``, ``district_boundaries.parquet`` and
``weather_payloads.parquet``.  Each job builds the lazy warehouse plan it
needs from those feeds and returns the result DataFrame; jobs that store
tables write them under :func:`flowmart.plans.warehouse.default_root`.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart import config
from flowmart.operators import series
from flowmart.operators.keys import number_rows, preserve_keys
from flowmart.operators.upsert import changed_since, high_water_mark_filter, upsert_by_key
from flowmart.plans import analytics, clean, history, mart, quality, reports, validation
from flowmart.plans.warehouse import Warehouse, default_root, full_refresh, incremental_refresh
from flowmart.sources import csv_mart
from flowmart.sources.raw import COUNTER_READINGS_SCHEMA, RawTables, ingest_counter_readings, ingest_district_boundaries, ingest_weather_hourly

# Incremental examples: the batch that arrives after the stored ones, and
# the run times of batch loads (batch b ran at FIRST_BATCH_RUN + b hours).
DEFAULT_BATCH = 37
FIRST_BATCH_RUN = _dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
DEFAULT_LEDGER_BATCH = 36


def _build(spark: SparkSession, folder: str) -> mart.WarehouseBuild:
    raw = RawTables(folder)
    return mart.WarehouseBuild(raw.readings(spark), raw.weather(spark), raw.districts(spark))


def _readings(spark, folder):
    return RawTables(folder).readings(spark)


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, default_root(spark, name))


# Landing -------------------------------------------------------------------


def ingest_counter_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the counter export into the raw table, partitioned by arrival batch."""
    wh = _warehouse(spark, "ingest")
    ingest_counter_readings(_readings(spark, folder), wh.path("raw", "counter_readings"))
    stored = spark.read.parquet(wh.path("raw", "counter_readings"))
    return stored.select("data", "colonnina", "direzione_centro", "direzione_periferia", "totale", "geo_point_2d", "load_batch")


def ingest_weather_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the flattened hourly weather file, replacing the raw weather table."""
    wh = _warehouse(spark, "ingest")
    ingest_weather_hourly(RawTables(folder).weather(spark), wh.path("raw", "weather_hourly"))
    return spark.read.parquet(wh.path("raw", "weather_hourly"))


def ingest_district_boundaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the district outline records, replacing the raw districts table."""
    wh = _warehouse(spark, "ingest")
    ingest_district_boundaries(RawTables(folder).districts(spark), wh.path("raw", "district_boundaries"))
    return spark.read.parquet(wh.path("raw", "district_boundaries")).select("district", "centre_lon", "centre_lat", "geometry_type", "coordinates")


def flatten_weather_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten weather API responses to hourly rows; write rejected responses aside."""
    hours, rejected = clean.flatten_weather_payloads(RawTables(folder).payloads(spark))
    wh = _warehouse(spark, "payloads")
    wh.replace(rejected, "quarantine", "rejected_payloads")
    return wh.replace(hours, "raw", "weather_payload_hours")


# Cleaned layer -------------------------------------------------------------


def clean_readings_job(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Build and store the cleaned readings table, partitioned by year and month."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    wh = _warehouse(spark, "clean")
    b = _build(spark, folder)
    stamped = clean.stamp_audit_columns(b.readings, run_ts).withColumns({"year": F.year("date"), "month": F.month("date")})
    return wh.replace(stamped, "ods", "readings", ["year", "month"]).select(*clean.READING_COLUMNS)


def clean_weather_job(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Build and store the cleaned weather table; conflicting hours go to quarantine."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    wh = _warehouse(spark, "clean")
    b = _build(spark, folder)
    wh.replace(b.weather_conflicts, "quarantine", "weather_conflicts")
    stored = wh.replace(clean.stamp_audit_columns(b.weather, run_ts), "ods", "weather")
    return stored.select("ts", "temperature", "apparent_temperature", "weather_code")


def clean_stations_job(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Build and store the cleaned station table."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    wh = _warehouse(spark, "clean")
    stored = wh.replace(clean.stamp_audit_columns(_build(spark, folder).stations, run_ts), "ods", "stations")
    return stored.select("station", "lat", "lon", "ts")


def clean_districts_job(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Build and store the cleaned district table (fails on conflicting records)."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    wh = _warehouse(spark, "clean")
    stored = wh.replace(clean.stamp_audit_columns(_build(spark, folder).districts, run_ts), "ods", "districts")
    return stored.select("district", "centre_lat", "centre_lon", "area", "n_polygons", "n_rings", "boundary")


# Mart ------------------------------------------------------------------------


def _publish_dimension(spark, name, df, run_ts=None):
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    wh = _warehouse(spark, "mart")
    stored = wh.replace(df, "mart", name)
    wh.record_run(name, run_ts)
    return stored


def build_dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the date dimension; record the run."""
    return _publish_dimension(spark, "dim_date", _build(spark, folder).dim_date)


def build_dim_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the hour-of-day dimension; record the run."""
    return _publish_dimension(spark, "dim_hour", _build(spark, folder).dim_hour)


def build_dim_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the weather dimension; record the run."""
    return _publish_dimension(spark, "dim_weather", _build(spark, folder).dim_weather)


def build_dim_district_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the district dimension; record the run."""
    return _publish_dimension(spark, "dim_district", _build(spark, folder).dim_district)


def build_dim_station_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the station dimension; record the run."""
    return _publish_dimension(spark, "dim_station", _build(spark, folder).dim_station)


def build_fact_reading_job(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Build and store the reading fact, partitioned by year and month; record the run."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    wh = _warehouse(spark, "mart")
    stored = wh.replace(_build(spark, folder).fact, "mart", "fact_reading", ["year", "month"])
    wh.record_run("fact_reading", run_ts)
    return stored.select(*mart.FACT_COLUMNS)


def station_district_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every counter position with each district it lies in or within tolerance of."""
    return _build(spark, folder).candidates


def nearest_district_per_station_job(spark: SparkSession, folder: str) -> DataFrame:
    """One position and district per counter, by nearest district centre."""
    return _build(spark, folder).nearest


def full_refresh_warehouse_job(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Rebuild every cleaned and mart table from the raw feeds; row count per table."""
    raw = RawTables(folder)
    wh = _warehouse(spark, "full")
    return full_refresh(wh, raw.readings(spark), raw.weather(spark), raw.districts(spark), run_ts)


def record_run_ledger_job(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """The run ledger after a full refresh started at ``run_ts``."""
    run_ts = run_ts or _dt.datetime(2026, 1, 1, 12, 0, 0, tzinfo=_dt.timezone.utc)
    raw = RawTables(folder)
    wh = _warehouse(spark, "ledger")
    full_refresh(wh, raw.readings(spark), raw.weather(spark), raw.districts(spark), run_ts).collect()
    return wh.ledger()


def export_mart_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh, then export the six mart tables as CSV folders; rows per table."""
    raw = RawTables(folder)
    wh = _warehouse(spark, "export")
    full_refresh(wh, raw.readings(spark), raw.weather(spark), raw.districts(spark)).collect()
    return csv_mart.export_mart_csv(wh, wh.root + "/export")


def reload_mart_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the mart as CSV, read it back with declared types, count mismatches."""
    raw = RawTables(folder)
    wh = _warehouse(spark, "export")
    full_refresh(wh, raw.readings(spark), raw.weather(spark), raw.districts(spark)).collect()
    csv_mart.export_mart_csv(wh, wh.root + "/export").collect()
    return csv_mart.compare_reloaded(wh, wh.root + "/export")


def validate_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh, then check the mart's keys and links and export it if they hold."""
    raw = RawTables(folder)
    wh = _warehouse(spark, "validate")
    full_refresh(wh, raw.readings(spark), raw.weather(spark), raw.districts(spark))
    return validation.export_if_valid(wh, wh.root + "/export")


# Incremental ---------------------------------------------------------------


def high_water_mark_delta_job(spark: SparkSession, folder: str, batch: int = DEFAULT_BATCH) -> DataFrame:
    """Rows of one batch strictly newer than the newest reading stored before it."""
    raw = _readings(spark, folder)
    # Replacing earlier deliveries leaves a row of every time, so the newest time needs no replacement.
    target = clean.parse_readings(raw.where(F.col("load_batch") < batch))
    source = clean.parse_readings(raw.where(F.col("load_batch") == batch))
    return high_water_mark_filter(source, target, "ts")


def upsert_readings_by_key_job(spark: SparkSession, folder: str, batch: int = DEFAULT_BATCH) -> DataFrame:
    """Merge one batch into the readings stored before it, rewriting touched partitions only."""
    raw = _readings(spark, folder)
    wh = _warehouse(spark, "upsert")
    ym = lambda df: df.withColumns({"year": F.year("date"), "month": F.month("date")})
    wh.replace(ym(clean.clean_readings(raw.where(F.col("load_batch") < batch))), "ods", "readings", ["year", "month"])
    delta = ym(clean.parse_readings(raw.where(F.col("load_batch") == batch)))
    current = wh.read("ods", "readings")
    # A list of months, bounded by the reporting window, prunes the stored partitions.
    month = F.col("year") * 100 + F.col("month")
    touched = [r[0] for r in delta.select(month).distinct().collect()]
    affected = current.where(month.isin(touched))
    merged = upsert_by_key(affected, delta.select(*current.columns), ["ts", "station"]).checkpoint(eager=True)
    wh.overwrite_partitions(merged, "ods", "readings", ["year", "month"])
    return wh.read("ods", "readings").select(*clean.READING_COLUMNS)


def batch_run_time(load_batch_col, first_run=FIRST_BATCH_RUN):
    """Run time of the load that stored a batch: one hourly run per batch."""
    return F.timestamp_add("HOUR", load_batch_col, F.lit(first_run).cast("timestamp"))


def changed_since_last_run_job(spark: SparkSession, folder: str, ledger_batch: int = DEFAULT_LEDGER_BATCH) -> DataFrame:
    """Cleaned readings changed since the fact's last recorded run."""
    readings = clean.clean_readings(_readings(spark, folder)).withColumn("update_time", batch_run_time(F.col("load_batch")))
    since = FIRST_BATCH_RUN + _dt.timedelta(hours=ledger_batch)
    return changed_since(readings, F.lit(since).cast("timestamp")).select(
        "ts", "station", "inbound", "outbound", "total", "load_batch", "update_time"
    )


def stable_station_keys_job(spark: SparkSession, folder: str, batch: int = DEFAULT_BATCH) -> DataFrame:
    """Station keys that survive reloads: known names keep theirs, new names follow."""
    raw = _readings(spark, folder)
    before = clean.clean_stations(raw.where(F.col("load_batch") < batch)).select("station").distinct()
    existing = number_rows(before, ["station"], "station_id")
    later = clean.clean_stations(raw.where(F.col("load_batch") >= batch)).select("station").distinct()
    members = before.unionByName(later).distinct()
    keyed = preserve_keys(members, existing, "station", "station_id")
    known = existing.select("station", F.lit(False).alias("is_new"))
    return keyed.join(known, "station", "left").select(
        "station", "station_id", F.coalesce(F.col("is_new"), F.lit(True)).alias("is_new")
    )


def incremental_refresh_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fold every arrival batch in ascending order into an empty warehouse; stored readings."""
    raw = RawTables(folder)
    wh = _warehouse(spark, "incremental")
    # Landed by arrival batch, so that a fold reads its own batch only.
    ingest_counter_readings(raw.readings(spark), wh.path("raw", "counter_readings"))
    readings = spark.read.schema(COUNTER_READINGS_SCHEMA).parquet(wh.path("raw", "counter_readings"))
    batches = [r[0] for r in readings.select("load_batch").distinct().orderBy("load_batch").collect()]
    weather, districts = raw.weather(spark), raw.districts(spark)
    for b in batches:
        incremental_refresh(wh, readings.where(F.col("load_batch") == b), weather, districts, b, FIRST_BATCH_RUN + _dt.timedelta(hours=b))
    return wh.read("ods", "readings").select("ts", "station", "inbound", "outbound", "total", "load_batch")


# Quality --------------------------------------------------------------------


def quarantine_invalid_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings with problems, each with all its problem codes; written aside."""
    quarantined, _ = quality.quarantine_invalid_readings(_readings(spark, folder))
    wh = _warehouse(spark, "quality")
    return wh.replace(quarantined, "quarantine", "readings")


def exact_duplicate_readings_job(spark, folder):
    """Landed rows delivered more than once, identical in every column."""
    return quality.exact_duplicate_readings(_readings(spark, folder))


def ambiguous_clock_readings_job(spark, folder):
    """Counter-hours delivered with two UTC offsets for one clock reading."""
    return quality.ambiguous_clock_readings(_readings(spark, folder))


def weather_duplicate_hours_job(spark, folder):
    """Weather hours delivered more than once."""
    return quality.weather_duplicate_hours(RawTables(folder).weather(spark))


def weather_missing_hours_job(spark, folder):
    """Clock hours of the window without weather."""
    return quality.weather_missing_hours(RawTables(folder).weather(spark))


def station_outage_gaps_job(spark, folder):
    """Outages of at least six missing hours per counter."""
    return series.outage_gaps(clean.clean_readings(_readings(spark, folder)))


def station_monthly_completeness_job(spark, folder):
    """Share of each month's clock hours with a reading, per counter."""
    return series.monthly_completeness(clean.clean_readings(_readings(spark, folder)))


def stuck_counter_runs_job(spark, folder):
    """Runs of at least 48 consecutive zero readings per counter."""
    return series.stuck_runs(clean.clean_readings(_readings(spark, folder)))


def impute_missing_hours_job(spark, folder):
    """Each counter's complete hourly series with imputed missing hours."""
    return series.impute_missing_hours(clean.clean_readings(_readings(spark, folder)))


def rolling_7day_station_totals_job(spark, folder):
    """Daily passages per counter with a trailing seven-day total."""
    return series.rolling_daily_totals(clean.clean_readings(_readings(spark, folder)))


def counter_anomaly_flags_job(spark, folder):
    """Counter-hours far from the counter's usual level (median and MAD)."""
    return series.anomaly_flags(clean.clean_readings(_readings(spark, folder)))


def approx_station_total_quantiles_job(spark, folder):
    """Approximate hourly-total percentiles per counter."""
    return analytics.station_total_quantiles(clean.clean_readings(_readings(spark, folder)))


def moved_stations_job(spark, folder):
    """Counters reported at more than one position."""
    return analytics.moved_stations(clean.station_positions(_readings(spark, folder)))


def weather_location_monthly_climate_job(spark, folder):
    """Monthly climate per weather location from the raw API responses."""
    hours, _ = clean.flatten_weather_payloads(RawTables(folder).payloads(spark))
    return analytics.weather_location_monthly_climate(hours)


# Star reports -------------------------------------------------------------


def _star_job(fn, *parts: str, year: int = None):
    """A job for ``fn`` over the readings with the parts of the star that it reads."""

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_build(spark, folder).report_rows(*parts, year=year))

    job.__name__ = fn.__name__ + "_job"
    job.__doc__ = fn.__doc__
    return job


report_rush_hour_directions_job = _star_job(reports.rush_hour_directions, year=config.REPORT_YEAR)
report_district_directions_job = _star_job(reports.district_directions, "place", year=config.REPORT_YEAR)
report_station_traffic_map_job = _star_job(reports.station_traffic_map, "place", year=config.REPORT_YEAR)
report_hourly_profile_job = _star_job(reports.hourly_profile, "place")
report_traffic_by_precipitation_job = _star_job(reports.traffic_by_precipitation, "weather")
report_monthly_seasonality_job = _star_job(reports.monthly_seasonality)
report_monthly_trend_job = _star_job(reports.monthly_trend)
report_traffic_by_day_type_job = _star_job(reports.traffic_by_day_type, "place", year=config.REPORT_YEAR)
report_traffic_by_temperature_job = _star_job(reports.traffic_by_temperature, "weather")
top_districts_job = _star_job(reports.top_districts, "place")
cold_or_rain_average_job = _star_job(reports.cold_or_rain_average, "weather")
direction_balance_job = _star_job(reports.direction_balance)
peak_hours_job = _star_job(reports.peak_hours)
weekend_average_job = _star_job(reports.weekend_average)
yearly_trend_job = _star_job(reports.yearly_trend)
district_weekend_shift_job = _star_job(reports.district_weekend_shift, "place")
district_share_by_year_job = _star_job(reports.district_share_by_year, "place")
district_daily_totals_job = _star_job(reports.district_daily_totals, "place")
holiday_effect_by_hour_job = _star_job(reports.holiday_effect_by_hour)
temperature_response_curve_job = _star_job(reports.temperature_response_curve, "weather")
weather_by_hour_band_job = _star_job(reports.weather_by_hour_band, "weather")
station_yearly_growth_job = _star_job(reports.station_yearly_growth)
station_direction_balance_job = _star_job(reports.station_direction_balance)
station_hour_profile_job = _star_job(reports.station_hour_profile)
station_rank_within_district_job = _star_job(reports.station_rank_within_district, "place")
measure_summary_by_district_job = _star_job(reports.measure_summary_by_district, "place")
approx_stations_per_district_month_job = _star_job(reports.approx_stations_per_district_month, "place")
readings_without_weather_job = _star_job(reports.readings_without_weather, "weather")
weather_effect_model_job = _star_job(analytics.weather_effect_model, "weather")
station_profile_clusters_job = _star_job(analytics.station_profile_clusters)
like_for_like_trend_job = _star_job(reports.like_for_like_trend, "weather")


def hourly_demand_forecast_job(spark, folder):
    """Each counter's expected hourly passages on the day after its last reading."""
    b = _build(spark, folder)
    return analytics.hourly_demand_forecast(b.readings, b.weather)


def forecast_backtest_job(spark, folder):
    """Per counter and month of the report year, how far the forecast was off."""
    b = _build(spark, folder)
    return analytics.forecast_backtest(b.readings, b.weather)




densest_district_job = _star_job(reports.densest_district, "place")


def rainy_day_trend_job(spark, folder):
    """Yearly trend over facts on rainy dates."""
    b = _build(spark, folder)
    return reports.rainy_day_trend(b.report_rows(), b.dim_weather)


def unmatched_stations_job(spark, folder):
    """Counters left without a district, with their traffic."""
    b = _build(spark, folder)
    return reports.unmatched_stations(b.places, b.report_rows())


def build_dashboard_extract_job(spark, folder):
    """Build and store the flat table behind all dashboard sheets, replacing it whole."""
    extract = reports.dashboard_extract(_build(spark, folder).report_rows("place", "weather", by_time=True))
    stored = _warehouse(spark, "extract").replace(extract, "mart", "dashboard_extract", ["year"], gathered=True)
    return stored.select(*reports.EXTRACT_COLUMNS)


# Audits -------------------------------------------------------------------


def audit_row_counts_job(spark, folder):
    """Rows of the raw readings, the raw weather and the built fact."""
    b = _build(spark, folder)
    count = lambda df, name: df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
    facts = count(b.report_rows(), "fact_reading")
    return count(b.raw_readings, "raw_readings").unionByName(count(b.raw_weather, "raw_weather")).unionByName(facts)


audit_station_activity_job = _star_job(reports.station_activity)
audit_data_coverage_job = _star_job(reports.data_coverage)


# History and names ------------------------------------------------------------


def reading_version_history_job(spark, folder):
    """Every delivered version of each counter-hour, with the batches between which it was current."""
    return history.reading_versions(clean.parse_readings(_readings(spark, folder)))


def reconcile_incremental_load_job(spark, folder):
    """Month by month, what readings loaded batch by batch lack against a full refresh."""
    parsed = clean.parse_readings(_readings(spark, folder))
    return history.reconcile_readings(clean.keep_latest_batch(parsed), history.incrementally_loaded(parsed))


def station_name_variants_job(spark, folder):
    """Counter names that differ only in case or outer white space."""
    return quality.station_name_variants(_readings(spark, folder))


def merge_station_names_job(spark, folder):
    """Store the cleaned readings with each counter under one name; what merging changed, by counter."""
    raw = _readings(spark, folder)
    merged = quality.merge_station_names(clean.clean_readings(raw), quality.station_name_variants(raw))
    return quality.merged_name_effects(_warehouse(spark, "merged").replace(merged, "ods", "merged_readings", ["is_replaced"]))


def weather_revision_log_job(spark, folder):
    """Every delivered version of weather hours that came with differing measures."""
    return quality.weather_revision_log(RawTables(folder).weather(spark))


def annual_average_daily_traffic_job(spark, folder):
    """Annual average daily traffic per counter, not distorted by gaps."""
    return analytics.annual_average_daily_traffic(clean.clean_readings(_readings(spark, folder)))


def traffic_by_local_weather_job(spark, folder):
    """Average passages per sky description by the weather location nearest to each counter."""
    b = _build(spark, folder)
    hours, _ = clean.flatten_weather_payloads(RawTables(folder).payloads(spark))
    return analytics.traffic_by_local_weather(b.readings, b.places, hours)


def stream_batch_quality_batch(spark, folder):
    """Rows and problems per arrival batch, computed over the landed table at rest."""
    return quality.batch_quality(_readings(spark, folder))
