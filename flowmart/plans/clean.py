"""The cleaned layer: readings, weather, stations and districts.

Each function turns a raw feed into its cleaned table.  They are pure
DataFrame transformations; :mod:`flowmart.plans.warehouse` stores them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowmart import config
from flowmart.functions.geometry import boundary_area, parse_boundary
from flowmart.functions.position import parse_lat_lon
from flowmart.functions.time import clock_time, in_window
from flowmart.sources.raw import flatten_districts

READING_COLUMNS = ["ts", "date", "hour", "station", "inbound", "outbound", "total", "load_batch"]


def parse_readings(raw: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Parse the clock time, rename the counts and keep the reporting window.

    Rows with a null or unparsable time drop out.  Counts are copied as
    delivered (nulls and negatives included); the total is never recomputed.
    """
    parsed = raw.select(
        clock_time("data").alias("ts"),
        F.col("colonnina").alias("station"),
        F.col("direzione_centro").alias("inbound"),
        F.col("direzione_periferia").alias("outbound"),
        F.col("totale").alias("total"),
        F.col("load_batch"),
    ).where(in_window("ts", start, end))
    return parsed.withColumns({"date": F.to_date("ts"), "hour": F.hour("ts")}).select(*READING_COLUMNS)


def keep_latest_batch(parsed: DataFrame) -> DataFrame:
    """Later deliveries replace earlier ones, per counter-hour.

    For each (ts, station) with a station, only the rows of the highest
    ``load_batch`` holding that pair remain, all of them.  Rows without a
    station all remain.  The window is keyed on (ts, station), so even the
    busiest counter spreads over many tasks.
    """
    top = F.max("load_batch").over(Window.partitionBy("ts", "station"))
    return (
        parsed.withColumn("_top", top)
        .where(F.col("station").isNull() | (F.col("load_batch") == F.col("_top")))
        .drop("_top")
    )


def keep_latest_by_time(parsed: DataFrame) -> DataFrame:
    """The same rows as :func:`keep_latest_batch`, dealt out by time.

    Each task then holds a stretch of time, so tables partitioned by year or arrival batch
    can be written without moving the rows again.  Date and hour follow from the time and
    are not moved with it.
    """
    moved = keep_latest_batch(parsed.drop("date", "hour").repartitionByRange("ts"))
    return moved.withColumns({"date": F.to_date("ts"), "hour": F.hour("ts")}).select(*parsed.columns)


def clean_readings(raw: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Cleaned readings: parsed, windowed, with later batches replacing earlier ones."""
    return keep_latest_batch(parse_readings(raw, start, end))


def stamp_audit_columns(df: DataFrame, run_ts) -> DataFrame:
    """Set ``insert_time`` and ``update_time`` to the run's start time."""
    stamp = F.lit(run_ts).cast("timestamp")
    return df.withColumns({"insert_time": stamp, "update_time": stamp})


def clean_weather(raw: DataFrame):
    """One row per clock hour of weather, temperatures as decimal(10,2).

    Exact repeats count once.  Where one time has differing rows (the
    autumn clock hour, revised deliveries) the row greatest by temperature,
    then apparent temperature, then weather code wins, nulls lowest.
    Returns ``(weather, conflicts)``; ``conflicts`` lists the hours that had
    differing rows and how many variants each had.
    """
    measures = F.struct("temperature_2m", "apparent_temperature", "weather_code")
    per_hour = raw.distinct().groupBy("time").agg(
        F.max(measures).alias("best"), F.count(F.lit(1)).alias("n_variants")
    )
    weather = per_hour.select(
        F.col("time").alias("ts"),
        F.col("best.temperature_2m").cast("decimal(10,2)").alias("temperature"),
        F.col("best.apparent_temperature").cast("decimal(10,2)").alias("apparent_temperature"),
        F.col("best.weather_code").cast("int").alias("weather_code"),
    )
    conflicts = per_hour.where(F.col("n_variants") > 1).select(F.col("time").alias("ts"), "n_variants")
    return weather, conflicts


def station_positions(raw: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Named readings in the window with their parsed position, clock time and batch."""
    lat, lon = parse_lat_lon("geo_point_2d")
    return (
        raw.select(
            F.col("colonnina").alias("station"),
            lat.alias("lat"),
            lon.alias("lon"),
            clock_time("data").alias("ts"),
            "load_batch",
        )
        .where(F.col("station").isNotNull())
        .where(in_window("ts", start, end))
    )


def clean_stations(raw: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Distinct (station, lat, lon, ts); different texts of one position count once."""
    return station_positions(raw, start, end).drop("load_batch").distinct()


def clean_districts(raw: DataFrame) -> DataFrame:
    """One row per district with centre, nested outline, area and ring counts.

    Exact repeated records count once; two differing records with one name
    stop the job with an error rather than pick one silently.
    """
    flat = flatten_districts(raw).distinct()
    checked = flat.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("district"))).where(
        F.assert_true(
            F.col("_n") == 1, F.concat(F.lit("conflicting district records for "), F.col("district"))
        ).isNull()
    )
    shaped = checked.withColumn("boundary", parse_boundary("geometry_type", "coordinates"))
    return shaped.select(
        "district",
        "centre_lat",
        "centre_lon",
        boundary_area("boundary").alias("area"),
        F.size("boundary").cast("int").alias("n_polygons"),
        F.aggregate(F.transform("boundary", F.size), F.lit(0), lambda acc, v: acc + v).cast("int").alias("n_rings"),
        "boundary",
    )


def flatten_weather_payloads(payloads: DataFrame):
    """One row per hour of each weather response whose arrays agree in length.

    Returns ``(hours, rejected)``.  ``rejected`` lists responses whose four
    hourly arrays differ in length, with the lengths.  Responses fetched
    twice both produce rows; nothing is de-duplicated here.
    """
    lengths = payloads.withColumns(
        {
            "n_time": F.size("hourly.time"),
            "n_temperature": F.size("hourly.temperature_2m"),
            "n_apparent": F.size("hourly.apparent_temperature"),
            "n_code": F.size("hourly.weather_code"),
        }
    )
    same = (
        (F.col("n_time") == F.col("n_temperature"))
        & (F.col("n_time") == F.col("n_apparent"))
        & (F.col("n_time") == F.col("n_code"))
    )
    valid = F.coalesce(same, F.lit(False))
    rejected = lengths.where(~valid).select("payload_id", "n_time", "n_temperature", "n_apparent", "n_code")
    zipped = F.arrays_zip(
        F.col("hourly.time").alias("time"),
        F.col("hourly.temperature_2m").alias("temperature_2m"),
        F.col("hourly.apparent_temperature").alias("apparent_temperature"),
        F.col("hourly.weather_code").alias("weather_code"),
    )
    hours = (
        lengths.where(valid)
        .select("payload_id", "latitude", "longitude", F.posexplode(zipped).alias("pos", "h"))
        .select(
            "payload_id",
            "latitude",
            "longitude",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("h.time").try_cast("timestamp_ntz").alias("time"),
            F.col("h.temperature_2m").alias("temperature_2m"),
            F.col("h.apparent_temperature").alias("apparent_temperature"),
            F.col("h.weather_code").alias("weather_code"),
        )
    )
    return hours, rejected


# Reference SQL (DuckDB, over the raw tables as views named after them):
# one row per array position of every weather response whose four hourly
# arrays have equal length; tests compare it with the Spark result.
FLATTEN_WEATHER_PAYLOADS = """
WITH valid AS (
    SELECT payload_id, latitude, longitude, hourly
    FROM weather_payloads
    WHERE len(hourly.time) = len(hourly.temperature_2m)
      AND len(hourly.time) = len(hourly.apparent_temperature)
      AND len(hourly.time) = len(hourly.weather_code)
),
positions AS (
    SELECT payload_id, latitude, longitude, hourly, unnest(generate_series(1, len(hourly.time))) AS i
    FROM valid
)
SELECT payload_id, latitude, longitude, CAST(i AS INTEGER) AS position,
       try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS time,
       hourly.temperature_2m[i] AS temperature_2m,
       hourly.apparent_temperature[i] AS apparent_temperature,
       hourly.weather_code[i] AS weather_code
FROM positions
"""
