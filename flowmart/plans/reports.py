"""Reports over the star: dashboard sheets, business questions and summaries.

Every function takes the star (each fact row with its dimension attributes,
see :mod:`flowmart.plans.mart`) and returns the table behind one report.
Averages are per fact row (station-hour), over non-null values.  All are
plain grouped aggregations, so partial aggregation runs map-side and only
one row per group and task crosses the network.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowmart import config
from flowmart.functions.calendar import day_type
from flowmart.functions.labels import is_rain, precipitation_group
from flowmart.operators.keys import number_rows


EXTRACT_COLUMNS = [
    "date", "year", "month", "day", "is_weekend", "is_holiday", "day_type", "hour", "hour_band",
    "station", "lat", "lon", "district", "area",
    "temperature", "apparent_temperature", "weather_code", "description", "temperature_band", "precipitation",
    "inbound", "outbound", "total",
]


def unpivot_measures(df: DataFrame, ids, measures) -> DataFrame:
    """Measure columns to (measure, value) rows; null values are kept."""
    return df.unpivot(list(ids), list(measures), "measure", "value")


def _top_k(totals: DataFrame, order, k: int) -> DataFrame:
    # orderBy + limit plans as a distributed top-k (TakeOrderedAndProject);
    # numbering the k survivors afterwards is trivially small.
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rush_hour_directions(star: DataFrame, year: int = config.REPORT_YEAR, hours=config.RUSH_HOURS) -> DataFrame:
    """Average inbound and outbound per rush hour of the report year."""
    kept = star.where((F.col("year") == year) & F.col("hour").isin(list(hours)))
    avgs = kept.groupBy("hour").agg(
        F.avg("inbound").alias("avg_inbound"), F.avg("outbound").alias("avg_outbound")
    )
    return unpivot_measures(avgs, ["hour"], ["avg_inbound", "avg_outbound"]).select(
        "hour", "measure", F.col("value").cast("double")
    )


def district_directions(star: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Average outbound and inbound per district of the report year."""
    avgs = star.where(F.col("year") == year).groupBy("district").agg(
        F.avg("outbound").alias("avg_outbound"), F.avg("inbound").alias("avg_inbound")
    )
    return unpivot_measures(avgs, ["district"], ["avg_outbound", "avg_inbound"]).select(
        "district", "measure", F.col("value").cast("double")
    )


def station_traffic_map(star: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Average hourly total per counter in the report year, with position and district."""
    return (
        star.where(F.col("year") == year)
        .groupBy("station", "district", "lat", "lon")
        .agg(F.avg("total").alias("avg_total"))
        .select("station", "district", "lat", "lon", "avg_total")
    )


def hourly_profile(star: DataFrame, band_order=config.HOUR_BAND_ORDER) -> DataFrame:
    """Total passages per hour of day and district, with the band's display position."""
    sums = star.groupBy("hour_band", "hour", "district").agg(F.sum("total").alias("sum_total"))
    position = F.array_position(F.array(*[F.lit(b) for b in band_order]), F.col("hour_band")).cast("int")
    return sums.select(position.alias("band_position"), "hour_band", "hour", "district", "sum_total")


def traffic_by_precipitation(star: DataFrame) -> DataFrame:
    """Average hourly total per precipitation group and sky description."""
    return (
        star.withColumn("precipitation", precipitation_group("description"))
        .groupBy("precipitation", "description")
        .agg(F.avg("total").alias("avg_total"))
    )


def monthly_seasonality(star: DataFrame) -> DataFrame:
    """Total passages per month of the year, all years pooled."""
    return star.groupBy(F.month("date").alias("month")).agg(F.sum("total").alias("sum_total"))


def monthly_trend(star: DataFrame) -> DataFrame:
    """Total passages per calendar month."""
    return star.groupBy(F.trunc("date", "month").alias("month_start")).agg(F.sum("total").alias("sum_total"))


def traffic_by_day_type(star: DataFrame, year: int = config.REPORT_YEAR) -> DataFrame:
    """Average hourly total on working days against days off, per district, in the report year."""
    return (
        star.where(F.col("year") == year)
        .withColumn("day_type", day_type())
        .groupBy("day_type", "district")
        .agg(F.avg("total").alias("avg_total"))
    )


def traffic_by_temperature(star: DataFrame) -> DataFrame:
    """Average hourly total per temperature band; facts without weather form a null group."""
    return star.groupBy("temperature_band").agg(F.avg("total").alias("avg_total"))


def top_districts(star: DataFrame, k: int = 3) -> DataFrame:
    """The k districts with the most passages; counters without a district are left out."""
    sums = star.where(F.col("district").isNotNull()).groupBy("district").agg(F.sum("total").alias("sum_total"))
    top = _top_k(sums, [F.col("sum_total").desc_nulls_last(), F.col("district").asc()], k)
    return top.select("position", "district", "sum_total")


def cold_or_rain_average(star: DataFrame) -> DataFrame:
    """Average passages when cold, when raining, when both and when either.

    One pass computes all four conditions; facts without weather are neither.
    """
    has_weather = F.col("description").isNotNull()
    cold = has_weather & F.coalesce(F.col("temperature_band") == config.COLD, F.lit(False))
    rain = has_weather & is_rain("description")
    conditions = {"cold": cold, "rain": rain, "cold_and_rain": cold & rain, "cold_or_rain": cold | rain}
    aggs = []
    for name, cond in conditions.items():
        aggs.append(F.avg(F.when(cond, F.col("total"))).alias("avg_" + name))
        aggs.append(F.count_if(cond).alias("n_" + name))
    wide = star.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("condition"), F.col("avg_" + name).alias("avg_total"), F.col("n_" + name).alias("n_rows"))
                for name in conditions
            ]
        )
    )
    return wide.select(rows.alias("r")).select(
        F.col("r.condition").alias("condition"),
        F.col("r.avg_total").cast("double").alias("avg_total"),
        F.col("r.n_rows").cast("bigint").alias("n_rows"),
    )


def direction_balance(star: DataFrame) -> DataFrame:
    """Whether more passages head to the centre or to the outskirts."""
    sums = star.agg(F.sum("inbound").alias("sum_inbound"), F.sum("outbound").alias("sum_outbound"))
    dominant = (
        F.when(F.col("sum_inbound") > F.col("sum_outbound"), F.lit("centre"))
        .when(F.col("sum_outbound") > F.col("sum_inbound"), F.lit("outskirts"))
        .otherwise(F.lit("equal"))
    )
    return sums.select("sum_inbound", "sum_outbound", dominant.alias("dominant"))


def peak_hours(star: DataFrame, k: int = 6) -> DataFrame:
    """The k busiest hours of the day by total passages."""
    sums = star.groupBy("hour").agg(F.sum("total").alias("sum_total"))
    top = _top_k(sums, [F.col("sum_total").desc_nulls_last(), F.col("hour").asc()], k)
    return top.select("position", "hour", "sum_total")


def weekend_average(star: DataFrame) -> DataFrame:
    """Average passages per station-hour on Saturdays and Sundays."""
    return star.where(F.col("is_weekend") == 1).agg(
        F.avg("total").cast("double").alias("avg_total"), F.count(F.lit(1)).alias("n_rows")
    )


def _with_yoy(per_year: DataFrame, keys) -> DataFrame:
    # The group's previous row counts only if it is of the previous calendar year.
    by_year = Window.partitionBy(*keys).orderBy("year")
    adjoins = F.lag("year").over(by_year) == F.col("year") - 1
    joined = per_year.withColumn("_prev", F.when(adjoins, F.lag("avg_total").over(by_year)))
    yoy = F.when(F.col("_prev") != 0, (F.col("avg_total") - F.col("_prev")) / F.col("_prev") * 100)
    return joined.withColumn("yoy_pct", yoy.cast("double")).drop("_prev")


def yearly_trend(star: DataFrame) -> DataFrame:
    """Yearly passages with growth measured on the per-station-hour average."""
    per_year = star.groupBy("year").agg(
        F.sum("total").alias("sum_total"),
        F.avg("total").alias("avg_total"),
        F.count_distinct("station").alias("n_stations"),
    )
    return _with_yoy(per_year, []).select("year", "sum_total", "avg_total", "n_stations", "yoy_pct")


def like_for_like_trend(star: DataFrame) -> DataFrame:
    """Yearly change of traffic against like hours of the year before.

    Hours are alike in counter, month, hour of day, day type, sky and temperature band, so new
    counters, gaps and weather do not pass for growth.  Rows without a like one count only in ``matched_pct``.
    """
    alike = ["station", "month", "hour", "day_type", "description", "temperature_band"]
    rows = star.where(F.col("total").isNotNull() & F.col("description").isNotNull()).withColumn("day_type", day_type())
    groups = rows.groupBy("year", *alike).agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("sum_total"))
    earlier = Window.partitionBy(*alike).orderBy("year").rangeBetween(-1, -1)
    average = F.max(F.col("sum_total") / F.col("n")).over(earlier)
    groups = groups.withColumn("expected", average * F.col("n"))
    matched = F.col("expected").isNotNull()
    years = groups.groupBy("year").agg(
        F.sum(F.when(matched, F.col("n"))).alias("n_rows"),
        (F.sum(F.when(matched, F.col("n"))) / F.sum("n") * 100).alias("matched_pct"),
        F.sum(F.when(matched, F.col("sum_total"))).alias("actual_total"),
        F.sum("expected").alias("expected_total"),
    )
    change = F.when(F.col("expected_total") != 0, (F.col("actual_total") - F.col("expected_total")) / F.col("expected_total") * 100)
    return years.where("n_rows > 0").withColumn("change_pct", change)


def rainy_dates(dim_weather: DataFrame) -> DataFrame:
    """Dates with at least one hour of rain, showers or storm."""
    return dim_weather.where(is_rain("description")).select(F.to_date("ts").alias("date")).distinct()


def rainy_day_trend(star: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """The yearly trend over facts dated on rainy days.

    Rainy dates are at most one per day of the weather archive, so they are
    broadcast into a semi join.
    """
    on_rainy = star.join(F.broadcast(rainy_dates(dim_weather)), "date", "left_semi")
    return yearly_trend(on_rainy)


def densest_district(star: DataFrame, k: int = 1) -> DataFrame:
    """The k districts with the most passages per square degree of area."""
    sums = star.where(F.col("district").isNotNull()).groupBy("district", "area").agg(F.sum("total").alias("sum_total"))
    density = F.when(F.col("area") != 0, F.col("sum_total") / F.col("area"))
    dens = sums.withColumn("density", density.cast("double"))
    top = _top_k(dens, [F.col("density").desc_nulls_last(), F.col("district").asc()], k)
    return top.select("position", "district", "sum_total", "area", "density")


def district_weekend_shift(star: DataFrame, district=None) -> DataFrame:
    """Weekend against weekday average in one district (default: the one with the most facts, ties by name)."""
    named = star.where(F.col("district").isNotNull() if district is None else F.col("district") == district)
    per_district = named.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("is_weekend") == 0, F.col("total"))).alias("weekday_avg"),
        F.avg(F.when(F.col("is_weekend") == 1, F.col("total"))).alias("weekend_avg"),
    )
    change = F.when(F.col("weekday_avg") != 0, (F.col("weekend_avg") - F.col("weekday_avg")) / F.col("weekday_avg") * 100)
    return per_district.orderBy(F.desc("n"), F.asc("district")).limit(1).select(
        "district",
        F.col("weekday_avg").cast("double"),
        F.col("weekend_avg").cast("double"),
        change.cast("double").alias("change_pct"),
    )


def district_share_by_year(star: DataFrame) -> DataFrame:
    """Each district's share of the city's yearly passages."""
    sums = star.groupBy("year", "district").agg(F.sum("total").alias("sum_total"))
    year_total = F.sum("sum_total").over(Window.partitionBy("year"))
    share = F.when(year_total != 0, F.col("sum_total") / year_total * 100)
    return sums.select("year", "district", "sum_total", share.cast("double").alias("share_pct"))


def district_daily_totals(star: DataFrame) -> DataFrame:
    """Daily passages per district, with row and counter counts."""
    return star.groupBy("date", "district").agg(
        F.sum("inbound").alias("sum_inbound"),
        F.sum("outbound").alias("sum_outbound"),
        F.sum("total").alias("sum_total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("station").alias("n_stations"),
    )


def holiday_effect_by_hour(star: DataFrame) -> DataFrame:
    """Weekday holidays against ordinary weekdays and weekends, hour by hour."""
    kind = (
        F.when((F.col("is_holiday") == 1) & (F.col("is_weekend") == 0), F.lit("holiday"))
        .when(F.col("is_weekend") == 1, F.lit("weekend"))
        .otherwise(F.lit("workday"))
    )
    return star.withColumn("kind", kind).groupBy("kind", "hour").agg(
        F.avg("total").alias("avg_total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("date").alias("n_dates"),
    )


def temperature_response_curve(star: DataFrame) -> DataFrame:
    """Average passages per whole degree of air temperature."""
    kept = star.where(F.col("temperature").isNotNull())
    return kept.groupBy(F.floor("temperature").cast("int").alias("degree")).agg(
        F.avg("total").alias("avg_total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("weather_id").alias("n_hours"),
    )


def weather_by_hour_band(star: DataFrame) -> DataFrame:
    """Average passages per sky description within each time-of-day band."""
    return star.groupBy("hour_band", "description").agg(
        F.avg("total").alias("avg_total"), F.count(F.lit(1)).alias("n_rows")
    )


def station_yearly_growth(star: DataFrame) -> DataFrame:
    """Year-over-year change of each counter's average hourly passages."""
    per_year = star.groupBy("station", "year").agg(F.avg("total").alias("avg_total"), F.count(F.lit(1)).alias("n_rows"))
    return _with_yoy(per_year, ["station"]).select("station", "year", "avg_total", "n_rows", "yoy_pct")


def station_direction_balance(star: DataFrame) -> DataFrame:
    """Share of passages heading to the centre, mornings (6-11) and evenings (16-21)."""
    period = F.when(F.col("hour").between(6, 11), F.lit("morning")).when(F.col("hour").between(16, 21), F.lit("evening"))
    kept = star.where(F.col("inbound").isNotNull() & F.col("outbound").isNotNull()).withColumn("period", period)
    sums = kept.where(F.col("period").isNotNull()).groupBy("station", "period").agg(
        F.sum("inbound").alias("sum_inbound"), F.sum("outbound").alias("sum_outbound")
    )
    both = F.col("sum_inbound") + F.col("sum_outbound")
    share = F.when(both != 0, F.col("sum_inbound") / both)
    return sums.select("station", "period", "sum_inbound", "sum_outbound", share.cast("double").alias("inbound_share"))


def station_hour_profile(star: DataFrame) -> DataFrame:
    """Average passages per hour of day per counter, working days against days off."""
    return star.withColumn("day_type", day_type()).groupBy("station", "day_type", "hour").agg(
        F.avg("inbound").alias("avg_inbound"),
        F.avg("outbound").alias("avg_outbound"),
        F.avg("total").alias("avg_total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def station_rank_within_district(star: DataFrame) -> DataFrame:
    """Rank counters inside their district by yearly passages; null sums rank last together."""
    sums = star.groupBy("year", "district", "station").agg(F.sum("total").alias("sum_total"))
    rank = F.rank().over(Window.partitionBy("year", "district").orderBy(F.col("sum_total").desc_nulls_last()))
    return sums.select("year", "district", "station", "sum_total", rank.cast("int").alias("rank"))


def measure_summary_by_district(star: DataFrame) -> DataFrame:
    """Sums and averages of the three counts, the outbound median and row count, per district.

    The exact median keeps a value-to-frequency map per group, and counts
    take few distinct values, so even a very large district stays small.
    """
    return star.groupBy("district").agg(
        F.sum("inbound").alias("sum_inbound"),
        F.sum("outbound").alias("sum_outbound"),
        F.sum("total").alias("sum_total"),
        F.avg("inbound").alias("avg_inbound"),
        F.avg("outbound").alias("avg_outbound"),
        F.avg("total").alias("avg_total"),
        F.median("outbound").cast("double").alias("median_outbound"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_stations_per_district_month(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active counters per district and month (HyperLogLog++)."""
    return star.groupBy("district", F.trunc("date", "month").alias("month_start")).agg(
        F.approx_count_distinct("station", rsd).cast("bigint").alias("n_stations"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def unmatched_stations(places: DataFrame, facts: DataFrame) -> DataFrame:
    """Counters without a district, with their fact count and traffic."""
    unmatched = places.where(F.col("district").isNull()).select("station", "lat", "lon")
    traffic = facts.groupBy("station").agg(F.count(F.lit(1)).alias("n_facts"), F.sum("total").alias("sum_total"))
    return unmatched.join(traffic, "station", "left").select(
        "station",
        "lat",
        "lon",
        F.coalesce(F.col("n_facts"), F.lit(0)).cast("bigint").alias("n_facts"),
        "sum_total",
    )


def station_activity(facts: DataFrame) -> DataFrame:
    """Each counter's first and last reading date and fact count, in first-date order."""
    per = facts.groupBy("station").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")
    )
    numbered = number_rows(per, [F.col("first_date").asc_nulls_last(), F.col("station")], "position")
    return numbered.select(F.col("position").cast("int"), "station", "first_date", "last_date", "n_rows")


def data_coverage(facts: DataFrame, expected: int = config.EXPECTED_STATION_HOURS) -> DataFrame:
    """Fact rows as a percentage of the expected station-hours, to two decimals."""
    pct = F.round(F.col("n_rows").cast("decimal(38,0)") * 100 / F.lit(expected).cast("decimal(38,0)"), 2)
    return facts.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(expected).cast("bigint").alias("expected"), pct.cast("double").alias("pct")
    )


def dashboard_extract(star: DataFrame) -> DataFrame:
    """The flat table behind all dashboard sheets: every fact with what its keys point to.

    Facts without weather or district keep nulls there.  The reports of this module that
    use no other columns give the same result on the stored extract as on the star.
    """
    labelled = star.withColumns({"day_type": day_type(), "precipitation": precipitation_group("description")})
    return labelled.select(*EXTRACT_COLUMNS)


def readings_without_weather(star: DataFrame) -> DataFrame:
    """Facts that found no weather hour, by year and reason."""
    off_hour = (F.minute("ts") != 0) | (F.second("ts") != 0)
    reason = F.when(off_hour, F.lit("off_hour")).otherwise(F.lit("hour_missing"))
    return star.where(F.col("weather_id").isNull()).groupBy("year", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# Reference SQL (DuckDB, over the raw tables as views named after them) for
# sheets over the fact rows: named readings of 2021-2025, keeping for
# each (clock time, counter) only the rows of the latest arrival batch.
_FACT_ROWS_SQL = """
WITH parsed AS (
    SELECT try_cast(left(data, 19) AS TIMESTAMP) AS ts, colonnina AS station,
           direzione_centro AS inbound, direzione_periferia AS outbound, totale AS total, load_batch
    FROM counter_readings
),
facts AS (
    SELECT *
    FROM parsed
    WHERE station IS NOT NULL
      AND ts >= TIMESTAMP '2021-01-01 00:00:00' AND ts < TIMESTAMP '2026-01-01 00:00:00'
    QUALIFY load_batch = max(load_batch) OVER (PARTITION BY ts, station)
)
"""

MONTHLY_SEASONALITY = _FACT_ROWS_SQL + """
SELECT CAST(month(ts) AS INTEGER) AS month, sum(total) AS sum_total
FROM facts
GROUP BY 1
"""

MONTHLY_TREND = _FACT_ROWS_SQL + """
SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, sum(total) AS sum_total
FROM facts
GROUP BY 1
"""

DIRECTION_BALANCE = _FACT_ROWS_SQL + """
SELECT sum(inbound) AS sum_inbound, sum(outbound) AS sum_outbound,
       CASE WHEN sum(inbound) > sum(outbound) THEN 'centre'
            WHEN sum(outbound) > sum(inbound) THEN 'outskirts'
            ELSE 'equal' END AS dominant
FROM facts
"""

PEAK_HOURS = _FACT_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sum(total) DESC NULLS LAST, hour(ts)) AS INTEGER) AS position,
       CAST(hour(ts) AS INTEGER) AS hour, sum(total) AS sum_total
FROM facts
GROUP BY hour(ts)
QUALIFY position <= 6
"""

WEEKEND_AVERAGE = _FACT_ROWS_SQL + """
SELECT CAST(avg(total) AS DOUBLE) AS avg_total, count(*) AS n_rows
FROM facts
WHERE isodow(ts) IN (6, 7)
"""

YEARLY_TREND = _FACT_ROWS_SQL + """,
per_year AS (
    SELECT CAST(year(ts) AS INTEGER) AS year, sum(total) AS sum_total, avg(total) AS avg_total,
           count(DISTINCT station) AS n_stations
    FROM facts
    GROUP BY 1
)
SELECT y.year, y.sum_total, CAST(y.avg_total AS DOUBLE) AS avg_total, y.n_stations,
       CASE WHEN p.avg_total <> 0 THEN (y.avg_total - p.avg_total) / p.avg_total * 100 END AS yoy_pct
FROM per_year AS y
LEFT JOIN per_year AS p ON p.year = y.year - 1
"""
