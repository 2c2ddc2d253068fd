"""Quality checks on the landed feeds.

They read the raw rows as delivered and report problems without changing
anything; the cleaned layer decides separately what to keep.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowmart import config
from flowmart.functions.position import parse_lat_lon
from flowmart.functions.time import clock_time, in_window, is_autumn_repeat_hour, is_spring_gap_hour
from flowmart.operators.keys import broadcast_if_small
from flowmart.sources.raw import COUNTER_READINGS_SCHEMA

RAW_COLUMNS = [f.name for f in COUNTER_READINGS_SCHEMA.fields]

# Accepted time texts: ISO date and time with an optional "+HH:MM" offset,
# or date and time separated by a space.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?| [0-9]{2}:[0-9]{2}:[0-9]{2})$"

PROBLEM_CODES = [
    "null_time",
    "bad_time",
    "off_hour",
    "outside_window",
    "null_station",
    "padded_station",
    "bad_position",
    "null_count",
    "negative_count",
    "total_mismatch",
]


def _problem_checks(start, end) -> dict:
    """By problem code, a column that is true for raw readings with that problem (else false or null)."""
    data = F.col("data")
    ts = clock_time("data")
    good_text = data.rlike(TIME_PATTERN) & ts.isNotNull()
    lat, _ = parse_lat_lon("geo_point_2d")
    counts = [F.col("direzione_centro"), F.col("direzione_periferia"), F.col("totale")]
    return {
        "null_time": data.isNull(),
        "bad_time": data.isNotNull() & ~good_text,
        "off_hour": good_text & ((F.minute(ts) != 0) | (F.second(ts) != 0)),
        "outside_window": good_text & ~in_window(ts, start, end),
        "null_station": F.col("colonnina").isNull(),
        "padded_station": F.col("colonnina").rlike(r"^\s|\s$"),
        "bad_position": lat.isNull(),
        "null_count": counts[0].isNull() | counts[1].isNull() | counts[2].isNull(),
        "negative_count": (counts[0] < 0) | (counts[1] < 0) | (counts[2] < 0),
        "total_mismatch": counts[2] != counts[0] + counts[1],
    }


def reading_problems(start=config.WINDOW_START, end=config.WINDOW_END):
    """Column: the problem codes of a raw reading, in the fixed order above."""
    checks = _problem_checks(start, end)
    flagged = [F.when(F.coalesce(checks[code], F.lit(False)), F.lit(code)) for code in PROBLEM_CODES]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def quarantine_invalid_readings(raw: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END):
    """Split raw readings into ``(quarantined, passed)``.

    Quarantined rows carry ``problems``, every code that applies; rows
    without problems pass on unchanged.  Repeated rows stay repeated.
    """
    tagged = raw.select(*RAW_COLUMNS, reading_problems(start, end).alias("problems"))
    quarantined = tagged.where(F.size("problems") > 0)
    passed = tagged.where(F.size("problems") == 0).select(*RAW_COLUMNS)
    return quarantined, passed


def batch_quality(raw: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Rows per arrival batch and problem code, plus each batch's row count as 'all'."""
    checks = {"all": F.lit(True), **_problem_checks(start, end)}
    counts = raw.groupBy("load_batch").agg(*[F.count_if(check).alias(code) for code, check in checks.items()])
    return counts.unpivot("load_batch", list(checks), "problem", "n_rows").where(F.col("n_rows") > 0)


def exact_duplicate_readings(raw: DataFrame) -> DataFrame:
    """Raw rows delivered two or more times, identical in every column.

    Hardly any row repeats, so counting before equal rows are brought together
    would only fill the tasks' memory.
    """
    return raw.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def ambiguous_clock_readings(raw: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Counter-hours delivered with two or more UTC offsets for one clock reading.

    The repeated autumn hour merges into one fact key; this lists where it did.
    """
    offset = F.when(F.length("data") > 19, F.substring("data", 20, 6))
    parsed = raw.select(
        F.col("colonnina").alias("station"), clock_time("data").alias("ts"), offset.alias("offset")
    ).where(F.col("station").isNotNull() & F.col("offset").isNotNull() & in_window("ts", start, end))
    grouped = parsed.groupBy("station", "ts").agg(
        F.sort_array(F.collect_set("offset")).alias("offsets"), F.count(F.lit(1)).alias("n_rows")
    )
    return grouped.where(F.size("offsets") >= 2)


def weather_duplicate_hours(raw_weather: DataFrame) -> DataFrame:
    """Weather times delivered more than once, and whether the clock really repeats."""
    row = F.struct("time", "temperature_2m", "apparent_temperature", "weather_code")
    per_time = raw_weather.groupBy("time").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_distinct")
    )
    return per_time.where(F.col("n_rows") >= 2).select(
        "time", "n_rows", "n_distinct", is_autumn_repeat_hour("time").alias("is_clock_repeat")
    )


def clock_hours(spark, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Every existing clock hour from start (inclusive) to end (exclusive).

    The spring-forward hour does not exist and is left out.  One row per
    hour of the window bounds the size.
    """
    n_hours = int((end - start).total_seconds() // 3600)
    base = F.lit(start).cast("timestamp_ntz")
    hours = spark.range(n_hours).select(F.timestamp_add("HOUR", F.col("id"), base).alias("ts"))
    return hours.where(~is_spring_gap_hour("ts"))


def weather_missing_hours(raw_weather: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Clock hours without weather, plus hours whose only rows lack both measures."""
    spark = raw_weather.sparkSession
    times = raw_weather.select(F.col("time").alias("ts"))
    missing = clock_hours(spark, start, end).join(times, "ts", "left_anti").withColumn("null_measures", F.lit(False))
    empty = (
        raw_weather.groupBy(F.col("time").alias("ts"))
        .agg(F.bool_and(F.col("temperature_2m").isNull() & F.col("weather_code").isNull()).alias("all_null"))
        .where("all_null")
        .select("ts", F.lit(True).alias("null_measures"))
    )
    return missing.unionByName(empty)


def station_name_variants(raw: DataFrame) -> DataFrame:
    """Counter names that differ only in case or outer white space, with the name to merge them under.

    That is the one with the most rows, on a tie the first in code-point order.  Accents,
    inner white space and digits tell counters apart.  Names are counted first, so
    a busy counter is one row from then on.
    """
    names = raw.where(F.col("colonnina").isNotNull()).groupBy(F.col("colonnina").alias("station")).agg(F.count(F.lit(1)).alias("n_rows"))
    trimmed = F.regexp_replace("station", r"(?U)^\s+|\s+$", "")
    # Upper case first: some letters have a lower case of their own only from there.
    alike = Window.partitionBy(F.lower(F.upper(trimmed)))
    main = F.first("station").over(alike.orderBy(F.desc("n_rows"), "station"))
    grouped = names.select("station", main.alias("main_name"), "n_rows", F.count(F.lit(1)).over(alike).alias("n_names"))
    return grouped.where("n_names > 1").drop("n_names")


def merge_station_names(readings: DataFrame, variants: DataFrame) -> DataFrame:
    """Cleaned readings with each counter under its main name, ``given_name`` as delivered.

    ``is_replaced`` marks the readings that a later batch delivered again under another
    spelling; without them the rest are the cleaned readings of the merged counters.
    """
    named = broadcast_if_small(variants.select("station", "main_name"))
    merged = readings.join(named, "station", "left").withColumnRenamed("station", "given_name")
    merged = merged.withColumn("station", F.coalesce("main_name", "given_name")).drop("main_name")
    latest = F.max("load_batch").over(Window.partitionBy("ts", "station"))
    return merged.withColumn("is_replaced", F.col("station").isNotNull() & (F.col("load_batch") < latest))


def merged_name_effects(merged: DataFrame) -> DataFrame:
    """Per counter: spellings, rows and passages it now has, and the rows that merging replaced."""
    kept = ~F.col("is_replaced")
    return merged.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.count_distinct(F.when(kept, F.col("given_name"))).alias("n_names"),
        F.count_if(kept).alias("n_rows"),
        F.sum(F.when(kept, F.col("total"))).alias("sum_total"),
        F.count_if(~kept).alias("n_dropped"),
    )


def weather_revision_log(weather: DataFrame) -> DataFrame:
    """Every delivered version of weather hours that came with differing measures.

    ``is_kept`` marks the version the cleaned weather keeps, and ``is_clock_repeat`` the autumn
    hour that two real hours share, where differing rows need not be a revision.
    """
    measures = ["temperature_2m", "apparent_temperature", "weather_code"]
    versions = weather.groupBy("time", *measures).agg(F.count(F.lit(1)).alias("n_copies"))
    hour = Window.partitionBy("time")
    value = F.struct(*measures)
    marked = versions.withColumns({"n_versions": F.count(F.lit(1)).over(hour), "is_kept": value == F.max(value).over(hour)})
    return marked.where("n_versions > 1").select(
        "time", *measures, "n_copies", "is_kept", is_autumn_repeat_hour("time").alias("is_clock_repeat")
    )


# Reference SQL (DuckDB, over the raw tables as views named after them) for
# four of the checks above; tests compare them with the Spark results.

# Landed reading rows delivered two or more times, identical in every column.
EXACT_DUPLICATE_READINGS = """
SELECT data, colonnina, direzione_centro, direzione_periferia, totale, geo_point_2d, load_batch,
       count(*) AS n_copies
FROM counter_readings
GROUP BY ALL
HAVING count(*) >= 2
"""

# Weather times delivered more than once; the clock really repeats only at
# 02:00 on the last Sunday of October.
WEATHER_DUPLICATE_HOURS = """
WITH per_time AS (
    SELECT time, count(*) AS n_rows,
           count(DISTINCT (time, temperature_2m, apparent_temperature, weather_code)) AS n_distinct
    FROM weather_hourly
    GROUP BY time
    HAVING count(*) >= 2
)
SELECT time, n_rows, n_distinct,
       hour(time) = 2 AND minute(time) = 0 AND second(time) = 0
       AND CAST(time AS DATE) = make_date(year(time), 10, 31)
                                - CAST(dayofweek(make_date(year(time), 10, 31)) AS INTEGER)
       AS is_clock_repeat
FROM per_time
"""

# Clock hours of 2021-2025 without any weather row (the spring-forward hour,
# 02:00 on the last Sunday of March, does not exist), plus hours whose rows
# all lack both temperature and weather code.
WEATHER_MISSING_HOURS = """
WITH hours AS (
    SELECT CAST(h AS TIMESTAMP) AS ts
    FROM generate_series(TIMESTAMP '2021-01-01 00:00:00', TIMESTAMP '2025-12-31 23:00:00', INTERVAL 1 HOUR) AS t(h)
),
existing AS (
    SELECT ts FROM hours
    WHERE NOT (hour(ts) = 2
               AND CAST(ts AS DATE) = make_date(year(ts), 3, 31)
                                      - CAST(dayofweek(make_date(year(ts), 3, 31)) AS INTEGER))
)
SELECT ts, false AS null_measures
FROM existing
WHERE ts NOT IN (SELECT time FROM weather_hourly WHERE time IS NOT NULL)
UNION ALL
SELECT time AS ts, true AS null_measures
FROM weather_hourly
GROUP BY time
HAVING bool_and(temperature_2m IS NULL AND weather_code IS NULL)
"""

# Counter-hours of 2021-2025 delivered with two or more distinct UTC offsets
# for one clock reading (named rows whose time text carries an offset).
AMBIGUOUS_CLOCK_READINGS = """
WITH parsed AS (
    SELECT colonnina AS station,
           try_cast(left(data, 19) AS TIMESTAMP) AS ts,
           CASE WHEN length(data) > 19 THEN substring(data, 20, 6) END AS utc_offset
    FROM counter_readings
)
SELECT station, ts, list_sort(list_distinct(list(utc_offset))) AS offsets, count(*) AS n_rows
FROM parsed
WHERE station IS NOT NULL AND utc_offset IS NOT NULL
  AND ts >= TIMESTAMP '2021-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY station, ts
HAVING count(DISTINCT utc_offset) >= 2
"""
