"""The streaming jobs over landed counter readings.

* :func:`hourly_city_totals_writer` — city-wide passages per event-time hour,
  with Spark's watermark dropping rows later than the allowed lateness and
  each hour emitted once, when final; :func:`late_rows_writer` counts the
  rows each arrival batch loses to that lateness rule.
* :func:`silence_alerts_writer` — counters with no reading for a while
  behind the newest reading of the whole stream.
* :func:`batch_quality_writer` — rows and problem codes per arrival batch.
* :func:`warehouse_load_writer` — the incremental warehouse load, one fold
  per arrival batch.

Each ``*_writer`` returns a configured :class:`DataStreamWriter`; start it
with a checkpoint folder (continuously, or with
:func:`flowmart.streaming.runner.process_available` on a schedule).  The
``read_*`` functions read what the streams have written.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from flowmart.functions.time import epoch_seconds, hour_start
from flowmart.plans import clean, quality
from flowmart.plans.warehouse import Warehouse, incremental_refresh
from flowmart.streaming.runner import batch_path, event_time, latest_batch_below, wall_clock, write_batch

LATENESS_HOURS = 48
SILENCE_HOURS = 48

_SILENCE_STATE = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("alerted_ts", T.TimestampNTZType()),
    ]
)
_MAX_STATE = T.StructType([T.StructField("max_ts", T.TimestampNTZType())])


def _arrival_batches(batch: DataFrame) -> list:
    """The arrival batches inside one micro-batch, ascending (normally one)."""
    return [r[0] for r in batch.select("load_batch").distinct().orderBy("load_batch").collect()]


def _previous_state(spark: SparkSession, state_root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    prev = latest_batch_below(spark, state_root, batch_id)
    if prev is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(state_root, prev))


# Hourly city totals -----------------------------------------------------------


def hourly_city_totals_writer(stream: DataFrame, out: str, lateness_hours: int = LATENESS_HOURS) -> DataStreamWriter:
    """Passages per clock hour of event time, each hour written once it is final.

    The readings are parsed and windowed as in the cleaned layer (without
    replacement of earlier deliveries).  The watermark trails the newest
    reading by ``lateness_hours``; a row whose hour ends at or before the
    watermark of the previous micro-batch is dropped, and an hour is emitted
    (appended) once the watermark passes its end.  Open hours stay in the
    checkpointed state until then.
    """
    rows = clean.parse_readings(stream).select(event_time("ts").alias("event"), "total")
    totals = (
        rows.withWatermark("event", "{0} hours".format(lateness_hours))
        .groupBy(F.window("event", "1 hour").alias("window"))
        .agg(F.sum("total").alias("sum_total"), F.count(F.lit(1)).alias("n_rows"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        final = batch.select(wall_clock("window.start").alias("window_start"), "sum_total", "n_rows")
        write_batch(final, out, batch_id)

    return totals.writeStream.outputMode("append").foreachBatch(emit)


def read_hourly_city_totals(spark: SparkSession, out: str, checkpoint: str = None) -> DataFrame:
    """Hours emitted so far; with ``checkpoint``, also the hours still open.

    Open hours are read from the stream's checkpointed state with Spark's
    state store reader, so a report can show every hour with kept rows
    before the watermark has closed the newest ones.
    """
    emitted = spark.read.parquet(out).select("window_start", "sum_total", "n_rows")
    if checkpoint is None:
        return emitted
    state = spark.read.format("statestore").load(checkpoint).select("key.window.start", "value.*")
    open_hours = state.toDF("start", "sum_total", "n_rows").select(
        wall_clock("start").alias("window_start"), F.col("sum_total").cast("bigint"), F.col("n_rows").cast("bigint")
    )
    return emitted.unionByName(open_hours)


def late_rows_writer(stream: DataFrame, out: str, state_root: str, lateness_hours: int = LATENESS_HOURS) -> DataStreamWriter:
    """Per arrival batch: rows read, rows too late for the hourly totals, and the watermark applied.

    Uses the same rule as :func:`hourly_city_totals_writer`: the watermark
    for a batch is the newest reading of all earlier batches minus
    ``lateness_hours`` (none before the first), and a row is late when its
    clock hour ends at or before it.  Readings outside the reporting window do not
    count, but a batch that holds no others still has its row.  The newest reading so far is the only
    state, kept per micro-batch under ``state_root``.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_hour = clean.parse_readings(batch).groupBy("load_batch", hour_start("ts").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.max("ts").alias("max_ts")
        )
        arrived = batch.select("load_batch").distinct().join(per_hour, "load_batch", "left").persist()
        newest = _previous_state(spark, state_root, batch_id, _MAX_STATE).agg(F.max("max_ts")).first()[0]
        results = []
        for load_batch in _arrival_batches(arrived):
            watermark = None if newest is None else newest - _dt.timedelta(hours=lateness_hours)
            hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
            late = F.when(hour_end <= F.lit(watermark).cast("timestamp_ntz"), F.col("n_rows"))
            row = arrived.where(F.col("load_batch") == load_batch).agg(F.sum("n_rows"), F.sum(late), F.max("max_ts")).first()
            results.append((load_batch, row[0] or 0, row[1] or 0, watermark))
            newest = max(filter(None, [newest, row[2]]), default=None)
        schema = "load_batch int, n_read bigint, n_dropped bigint, watermark timestamp_ntz"
        write_batch(spark.createDataFrame(results, schema).coalesce(1), out, batch_id)
        write_batch(spark.createDataFrame([(newest,)], _MAX_STATE).coalesce(1), state_root, batch_id)
        arrived.unpersist()

    return stream.writeStream.foreachBatch(count)


# Silence alerts -------------------------------------------------------------


def silence_alerts_writer(stream: DataFrame, out: str, state_root: str, silence_hours: int = SILENCE_HOURS) -> DataStreamWriter:
    """After each arrival batch, alert on counters silent for over ``silence_hours``.

    State, one row per counter (its newest reading time and the reading time
    it was last alerted for), is rewritten per micro-batch under
    ``state_root``; a replayed micro-batch starts again from the previous
    version.  A counter is alerted once per silence: again only after it
    has reported since and fallen silent anew.
    """
    rows = clean.parse_readings(stream).where(F.col("station").isNotNull()).select("ts", "station", "load_batch")

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest_per_station = batch.groupBy("load_batch", "station").agg(F.max("ts").alias("seen_ts")).persist()
        state = _previous_state(spark, state_root, batch_id, _SILENCE_STATE)
        alerts, kept = [], []
        for load_batch in _arrival_batches(newest_per_station):
            seen = newest_per_station.where(F.col("load_batch") == load_batch).select("station", "seen_ts")
            state = state.join(seen, "station", "full").select(
                "station", F.greatest("last_ts", "seen_ts").alias("last_ts"), "alerted_ts"
            )
            state = state.persist()
            kept.append(state)
            newest = state.agg(F.max("last_ts")).first()[0]
            silence = epoch_seconds(F.lit(newest).cast("timestamp_ntz")) - epoch_seconds("last_ts")
            silent = silence > silence_hours * 3600
            fresh = silent & (F.col("alerted_ts").isNull() | (F.col("alerted_ts") != F.col("last_ts")))
            alerts.append(
                state.where(fresh).select(
                    F.lit(load_batch).cast("int").alias("load_batch"),
                    "station",
                    "last_ts",
                    F.floor(silence / 3600).alias("silent_hours"),
                )
            )
            state = state.withColumn("alerted_ts", F.when(fresh, F.col("last_ts")).otherwise(F.col("alerted_ts")))
        empty = spark.createDataFrame([], "load_batch int, station string, last_ts timestamp_ntz, silent_hours bigint")
        result = empty
        for alert in alerts:
            result = result.unionByName(alert)
        write_batch(result, out, batch_id)
        write_batch(state, state_root, batch_id)
        newest_per_station.unpersist()
        for cached in kept:
            cached.unpersist()

    return rows.writeStream.foreachBatch(fold)


def read_silence_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(
        F.col("load_batch").cast("int"), "station", "last_ts", F.col("silent_hours").cast("bigint")
    )


# Batch quality --------------------------------------------------------------


def batch_quality_writer(stream: DataFrame, out: str) -> DataStreamWriter:
    """Rows per arrival batch and problem code as each micro-batch lands.

    Stateless: every micro-batch writes its own counts; reading sums them,
    so an arrival batch split over several micro-batches still counts once.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(quality.batch_quality(batch), out, batch_id)

    return stream.writeStream.foreachBatch(count)


def read_batch_quality(spark: SparkSession, out: str) -> DataFrame:
    stored = spark.read.parquet(out)
    return stored.groupBy(F.col("load_batch").cast("int").alias("load_batch"), "problem").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("load_batch", "n_read", "n_dropped", "watermark")


# Warehouse load -------------------------------------------------------------


def warehouse_load_writer(
    stream: DataFrame, warehouse: Warehouse, weather: DataFrame, districts: DataFrame, run_time=None
) -> DataStreamWriter:
    """Fold each micro-batch's arrival batches, in order, into ``warehouse``.

    Every fold is the incremental load (cleaned layer, mart tables, run
    ledger), and the warehouse logs each applied arrival batch, so a
    micro-batch replayed after a failure skips what it already applied.
    ``run_time(load_batch)`` gives the run's start time (default: now).
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for load_batch in _arrival_batches(batch):
            run_ts = run_time(load_batch) if run_time else _dt.datetime.now(_dt.timezone.utc)
            incremental_refresh(warehouse, batch.where(F.col("load_batch") == load_batch), weather, districts, load_batch, run_ts)
        batch.unpersist()

    return stream.writeStream.foreachBatch(fold)


def read_stored_readings(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("ods", "readings").select("ts", "station", "inbound", "outbound", "total", "load_batch")
