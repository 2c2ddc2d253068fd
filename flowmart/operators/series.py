"""Per-counter hourly series: gaps, stuck runs, completeness, imputation, rolling sums.

Each series is first reduced to one row per counter and clock time, so a
counter's series holds at most one row per time stamp of the reporting
window whatever the volume of raw rows behind it.  Windows partitioned by
counter therefore stay bounded even for the busiest multi-sensor site.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowmart.functions.time import epoch_hours, from_epoch_hours, is_spring_gap_hour, last_sunday


def on_the_hour(ts="ts"):
    t = F.col(ts)
    return (F.minute(t) == 0) & (F.second(t) == 0)


def spring_gap_hour(year) -> "F.Column":
    """Timestamp of the non-existent 02:00 on the last Sunday of March of a year column."""
    d = last_sunday(year, 3)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(2), F.lit(0), F.lit(0))


def _gap_hours_between(prev, cur):
    # Spring-forward hours strictly between two readings.
    years = F.sequence(F.year(prev), F.year(cur))
    return F.size(F.filter(years, lambda y: (spring_gap_hour(y) > prev) & (spring_gap_hour(y) < cur)))


def outage_gaps(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` missing clock hours between two readings of a counter."""
    hours = readings.where(F.col("station").isNotNull() & on_the_hour()).select("station", "ts").distinct()
    prev = F.lag("ts").over(Window.partitionBy("station").orderBy("ts"))
    pairs = hours.withColumn("prev", prev).where(F.col("prev").isNotNull())
    missing = epoch_hours("ts") - epoch_hours("prev") - 1 - _gap_hours_between(F.col("prev"), F.col("ts"))
    gaps = pairs.withColumn("n_hours", missing.cast("bigint")).where(F.col("n_hours") >= min_hours)
    first = from_epoch_hours(epoch_hours("prev") + 1)
    last = from_epoch_hours(epoch_hours("ts") - 1)
    skip = lambda t, step: F.when(is_spring_gap_hour(t), F.timestamp_add("HOUR", F.lit(step), t)).otherwise(t)
    return gaps.select(
        "station",
        skip(first, 1).alias("gap_start"),
        skip(last, -1).alias("gap_end"),
        "n_hours",
    )


def monthly_completeness(readings: DataFrame) -> DataFrame:
    """Share of a month's clock hours in which a counter delivered a reading."""
    hours = readings.where(F.col("station").isNotNull() & on_the_hour())
    per_month = hours.groupBy("station", F.trunc("date", "month").alias("month_start")).agg(
        F.count_distinct("ts").alias("n_hours")
    )
    days = F.dayofmonth(F.last_day("month_start"))
    expected = (days * 24 - F.when(F.month("month_start") == 3, 1).otherwise(0)).cast("bigint")
    return per_month.select(
        "station",
        "month_start",
        "n_hours",
        expected.alias("expected_hours"),
        (F.col("n_hours") / expected * 100).cast("double").alias("completeness_pct"),
    )


def per_station_time(readings: DataFrame) -> DataFrame:
    """Sum the three counts per counter and clock time (a group of nulls stays null)."""
    return (
        readings.where(F.col("station").isNotNull())
        .groupBy("station", "ts")
        .agg(F.sum("inbound").alias("inbound"), F.sum("outbound").alias("outbound"), F.sum("total").alias("total"))
    )


def stuck_runs(readings: DataFrame, min_len: int = 48) -> DataFrame:
    """Maximal runs of consecutive zero readings (both directions and total 0) per counter."""
    sums = per_station_time(readings)
    zero = F.coalesce((F.col("inbound") == 0) & (F.col("outbound") == 0) & (F.col("total") == 0), F.lit(False))
    by_station = Window.partitionBy("station").orderBy("ts")
    by_state = Window.partitionBy("station", "zero").orderBy("ts")
    islands = sums.withColumn("zero", zero).withColumn(
        "island", F.row_number().over(by_station) - F.row_number().over(by_state)
    )
    runs = islands.where("zero").groupBy("station", "island").agg(
        F.min("ts").alias("run_start"), F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("n_readings")
    )
    return runs.where(F.col("n_readings") >= min_len).select("station", "run_start", "run_end", "n_readings")


def _weekend_type():
    return F.when(F.dayofweek(F.to_date("ts")).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def impute_missing_hours(readings: DataFrame) -> DataFrame:
    """Complete each counter's hourly series inside its active span.

    Missing clock hours get the rounded mean of the counter's observed totals
    at the same hour and day type (null if none) and ``imputed = true``.

    Each reading brings the missing hours up to the counter's next one, so the
    readings are gone through once and no calendar is built beside them.
    """
    named = readings.where(F.col("station").isNotNull() & on_the_hour())
    observed = named.groupBy("station", "ts").agg(F.sum("total").alias("total"))
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("ts").over(Window.partitionBy("station").orderBy("ts"))
    stretches = observed.select("station", "total", F.col("ts").alias("read_ts"), following.alias("next_ts"))
    hours = F.when(F.col("next_ts") > F.col("read_ts") + hour, F.sequence("read_ts", F.col("next_ts") - hour, hour)).otherwise(F.array("read_ts"))
    series = stretches.select("station", "read_ts", "total", F.explode(hours).alias("ts")).withColumn("imputed", F.col("ts") != F.col("read_ts"))
    series = series.where(~F.col("imputed") | ~is_spring_gap_hour("ts"))
    alike = Window.partitionBy("station", F.hour("ts"), _weekend_type())
    typical = F.avg(F.when(~F.col("imputed"), F.col("total"))).over(alike)
    total = F.when(F.col("imputed"), F.round(typical).cast("bigint")).otherwise(F.col("total"))
    return series.select("station", "ts", total.alias("total"), "imputed")


def rolling_daily_totals(readings: DataFrame, days: int = 7) -> DataFrame:
    """Daily passages per counter with a trailing ``days``-day total and day count."""
    daily = readings.where(F.col("station").isNotNull()).groupBy("station", "date").agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("daily_total")
    )
    frame = Window.partitionBy("station").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "station",
        "date",
        "daily_total",
        F.sum("daily_total").over(frame).alias("rolling_7d"),
        F.count(F.lit(1)).over(frame).cast("int").alias("n_days"),
    )


def anomaly_flags(readings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Robust z-scores of each counter-hour against its usual level.

    The usual level is the median of the counter's hourly sums at the same
    hour and day type; the spread is the median absolute deviation (MAD).
    Exact medians keep a value-to-frequency map per group, which stays small
    because counts take few distinct values.  Median and deviation are taken where
    the group's rows already are, so the readings are gone through once.
    """
    sums = (
        readings.where(F.col("station").isNotNull() & F.col("total").isNotNull())
        .groupBy("station", "ts")
        .agg(F.sum("total").alias("total"))
        .withColumns({"hour": F.hour("ts"), "day_type": _weekend_type()})
    )
    alike = Window.partitionBy("station", "hour", "day_type")
    levelled = sums.withColumn("med", F.median("total").over(alike))
    dev = levelled.withColumn("dev", F.abs(F.col("total") - F.col("med")))
    scored = dev.withColumn("mad", F.median("dev").over(alike)).withColumn("score", F.when(F.col("mad") != 0, F.col("dev") / F.col("mad")))
    flagged = F.when(F.col("mad") == 0, F.col("total") != F.col("med")).otherwise(F.col("score") > threshold)
    return scored.select(
        "station",
        "ts",
        "total",
        F.col("med").cast("double"),
        F.col("mad").cast("double"),
        F.col("score").cast("double"),
        flagged.alias("flagged"),
    )


# Reference SQL (DuckDB, over the raw tables as views named after them) for
# monthly completeness: named readings of 2021-2025 on the hour, distinct
# hours per counter and month against the month's clock hours (one fewer in
# March for the skipped spring hour).
STATION_MONTHLY_COMPLETENESS = """
WITH parsed AS (
    SELECT colonnina AS station, try_cast(left(data, 19) AS TIMESTAMP) AS ts
    FROM counter_readings
),
per_month AS (
    SELECT station, CAST(date_trunc('month', ts) AS DATE) AS month_start, count(DISTINCT ts) AS n_hours
    FROM parsed
    WHERE station IS NOT NULL
      AND ts >= TIMESTAMP '2021-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00'
      AND minute(ts) = 0 AND second(ts) = 0
    GROUP BY ALL
),
expected AS (
    SELECT *, day(last_day(month_start)) * 24 - CASE WHEN month(month_start) = 3 THEN 1 ELSE 0 END AS expected_hours
    FROM per_month
)
SELECT station, month_start, n_hours, CAST(expected_hours AS BIGINT) AS expected_hours,
       n_hours / expected_hours * 100 AS completeness_pct
FROM expected
"""


# Reference SQL (DuckDB) for the trailing seven-day totals: cleaned named
# readings of 2021-2025 (latest arrival batch per clock time and counter),
# daily sums per counter, and a seven-calendar-day range window.
ROLLING_7DAY_STATION_TOTALS = """
WITH parsed AS (
    SELECT try_cast(left(data, 19) AS TIMESTAMP) AS ts, colonnina AS station, totale AS total, load_batch
    FROM counter_readings
),
cleaned AS (
    SELECT *
    FROM parsed
    WHERE station IS NOT NULL
      AND ts >= TIMESTAMP '2021-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00'
    QUALIFY load_batch = max(load_batch) OVER (PARTITION BY ts, station)
),
daily AS (
    SELECT station, CAST(ts AS DATE) AS date, coalesce(sum(total), 0) AS daily_total
    FROM cleaned
    GROUP BY 1, 2
)
SELECT station, date, daily_total,
       sum(daily_total) OVER w AS rolling_7d,
       CAST(count(*) OVER w AS INTEGER) AS n_days
FROM daily
WINDOW w AS (PARTITION BY station ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
