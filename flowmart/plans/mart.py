"""The star schema: four dimensions around the reading fact.

``WarehouseBuild`` assembles the cleaned layer and the mart lazily from the
three raw feeds; each attribute is a DataFrame computed on first use.  The
same reports run on a stored mart through :func:`star_from_mart`.
"""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart import config
from flowmart.functions.calendar import holiday_flag, weekend_flag
from flowmart.functions.geometry import boundary_wkt
from flowmart.functions.labels import hour_band, temperature_band, weather_description
from flowmart.operators.keys import broadcast_if_small, number_rows, number_small
from flowmart.operators.spatial import nearest_by_distance, with_centre_distance, within_distance_join
from flowmart.plans import clean
from flowmart.session import checkpoint_dir

DIM_DATE_COLUMNS = ["date_id", "date", "year", "month", "day", "is_weekend", "is_holiday"]
DIM_HOUR_COLUMNS = ["hour_id", "hour", "hour_band"]
DIM_WEATHER_COLUMNS = [
    "weather_id",
    "ts",
    "temperature",
    "apparent_temperature",
    "weather_code",
    "description",
    "temperature_band",
]
DIM_DISTRICT_COLUMNS = ["district_id", "district", "centre_lat", "centre_lon", "area", "boundary_wkt"]
DIM_STATION_COLUMNS = ["station_id", "station", "lat", "lon", "district_id"]
FACT_COLUMNS = ["date_id", "hour_id", "station_id", "weather_id", "inbound", "outbound", "total"]


def build_dim_date(readings: DataFrame, holidays=config.HOLIDAYS) -> DataFrame:
    """Dates seen in the readings (not a generated calendar), with calendar flags.

    The reporting window bounds the row count (one per day), so the dates
    are numbered in one task.
    """
    dates = readings.select("date").distinct()
    dim = number_small(dates, ["date"], "date_id").withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "day": F.dayofmonth("date"),
            "is_weekend": weekend_flag("date"),
            "is_holiday": holiday_flag("date", holidays),
        }
    )
    return dim.select(*DIM_DATE_COLUMNS)


def build_dim_hour(readings: DataFrame) -> DataFrame:
    """Hours of day seen in the readings, with their time-of-day band."""
    hours = readings.select("hour").distinct()
    return number_small(hours, ["hour"], "hour_id").withColumn("hour_band", hour_band("hour")).select(*DIM_HOUR_COLUMNS)


def build_dim_weather(weather: DataFrame) -> DataFrame:
    """Every cleaned weather hour, used by readings or not, with labels.

    Labels are set here, before any join, so a reading without weather gets
    a null band rather than the band of a null temperature.  One row per
    hour of the archive bounds the size, so the hours are numbered in one task.
    """
    dim = number_small(weather, ["ts"], "weather_id").withColumns(
        {"description": weather_description("weather_code"), "temperature_band": temperature_band("temperature")}
    )
    return dim.select(*DIM_WEATHER_COLUMNS)


def build_dim_district(districts: DataFrame) -> DataFrame:
    """Every cleaned district, with or without counters, keyed in name order."""
    keyed = number_rows(districts, ["district"], "district_id")
    return keyed.withColumn("boundary_wkt", boundary_wkt("boundary")).select(*DIM_DISTRICT_COLUMNS)


def station_district_candidates(
    stations: DataFrame,
    districts: DataFrame,
    tolerance: float = config.DISTRICT_TOLERANCE,
    cell: float = config.SPATIAL_CELL,
) -> DataFrame:
    """Every distinct counter position paired with each district it lies in or near.

    A position with no district (or no coordinates) keeps one row with a
    null district.  ``centre_distance`` is the planar distance to the
    district's supplied centre.
    """
    points = stations.select("station", "lat", "lon")
    pairs = within_distance_join(points, districts, ("station", "lat", "lon"), "district", tolerance, cell)
    return with_centre_distance(pairs, districts).select("station", "lat", "lon", "district", "centre_distance")


def nearest_district_per_station(candidates: DataFrame) -> DataFrame:
    """One position and district per counter: the candidate with the nearest centre.

    Ties go to the district first in code-point order, then the smaller
    latitude and longitude.  Nulls sort last, so a matched position beats an
    unmatched one.
    """
    order = [
        F.col("centre_distance").asc_nulls_last(),
        F.col("district").asc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lon").asc_nulls_last(),
    ]
    return nearest_by_distance(candidates, "station", order).select("station", "lat", "lon", "district", "centre_distance")


def build_dim_station(nearest: DataFrame, dim_district: DataFrame) -> DataFrame:
    """One row per counter name with its chosen position and district key."""
    keyed = number_rows(nearest, ["station"], "station_id")
    with_key = keyed.join(dim_district.select("district", "district_id"), "district", "left")
    return with_key.select(*DIM_STATION_COLUMNS)


def star_from_readings(
    readings: DataFrame,
    dim_date: DataFrame,
    dim_hour: DataFrame,
    dim_station: DataFrame,
    dim_district: DataFrame,
    dim_weather: DataFrame,
) -> DataFrame:
    """Each named cleaned reading with every dimension attribute.

    Date, hour and weather dimensions are bounded by the reporting window,
    so they are broadcast; the station dimension grows with the number of
    counters and is left to adaptive execution, which broadcasts it while
    it is small and otherwise splits the skewed partitions of busy counters.
    The weather join is on the exact timestamp and keeps readings without
    weather.
    """
    stations = dim_station.join(broadcast_if_small(dim_district.select("district_id", "district", "area")), "district_id", "left")
    weather = dim_weather.withColumnRenamed("ts", "weather_ts")
    named = readings.where(F.col("station").isNotNull())
    return (
        named.join(F.broadcast(dim_date), "date")
        .join(F.broadcast(dim_hour), "hour")
        .join(broadcast_if_small(stations), "station")
        .join(F.broadcast(weather), F.col("ts") == F.col("weather_ts"), "left")
        .drop("weather_ts")
    )


def fact_from_readings(
    readings: DataFrame, dim_date: DataFrame, dim_hour: DataFrame, dim_station: DataFrame, dim_weather: DataFrame
) -> DataFrame:
    """Each named cleaned reading with its dimension keys, from stored dimensions.

    The file sizes of the stored dimensions tell Spark which of them to
    broadcast.  Readings without weather keep a null weather key.
    """
    weather = dim_weather.select(F.col("ts").alias("weather_ts"), "weather_id")
    return (
        readings.where(F.col("station").isNotNull())
        .join(dim_date.select("date", "date_id"), "date")
        .join(dim_hour.select("hour", "hour_id"), "hour")
        .join(dim_station.select("station", "station_id"), "station")
        .join(weather, F.col("ts") == F.col("weather_ts"), "left")
        .select(*FACT_COLUMNS, "ts", F.year("date").alias("year"), F.month("date").alias("month"), "load_batch")
    )


def fact_from_star(star: DataFrame) -> DataFrame:
    """The fact's keys and measures, plus ts, year and month for storage."""
    return star.select(*FACT_COLUMNS, "ts", "year", "month")


def star_from_mart(fact, dim_date, dim_hour, dim_station, dim_district, dim_weather) -> DataFrame:
    """The same star as :func:`star_from_readings`, from stored mart tables."""
    stations = dim_station.join(broadcast_if_small(dim_district.select("district_id", "district", "area")), "district_id", "left")
    dates = dim_date.drop("year", "month") if "year" in fact.columns else dim_date
    return (
        fact.join(F.broadcast(dates), "date_id")
        .join(F.broadcast(dim_hour), "hour_id")
        .join(broadcast_if_small(stations), "station_id")
        .join(F.broadcast(dim_weather.withColumnRenamed("ts", "weather_ts")), "weather_id", "left")
        .drop("weather_ts")
    )


@dataclass
class WarehouseBuild:
    """The cleaned layer and mart of one run, computed lazily from the raw feeds."""

    raw_readings: DataFrame
    raw_weather: DataFrame
    raw_districts: DataFrame
    start: object = config.WINDOW_START
    end: object = config.WINDOW_END
    tolerance: float = config.DISTRICT_TOLERANCE
    cell: float = config.SPATIAL_CELL
    holidays: list = field(default_factory=lambda: list(config.HOLIDAYS))

    @cached_property
    def readings(self) -> DataFrame:
        return clean.keep_latest_batch(self.parsed)

    @cached_property
    def _weather_and_conflicts(self):
        return clean.clean_weather(self.raw_weather)

    @property
    def weather(self) -> DataFrame:
        return self._weather_and_conflicts[0]

    @property
    def weather_conflicts(self) -> DataFrame:
        return self._weather_and_conflicts[1]

    @cached_property
    def stations(self) -> DataFrame:
        return clean.clean_stations(self.raw_readings, self.start, self.end)

    @cached_property
    def districts(self) -> DataFrame:
        # Small (one row per district) and used by several joins: computed
        # once into the shared checkpoint folder.
        checkpoint_dir(self.raw_districts.sparkSession)
        return clean.clean_districts(self.raw_districts).checkpoint(eager=True)

    @cached_property
    def positions(self) -> DataFrame:
        # Distinct positions straight from the feed: partial aggregation
        # shrinks them map-side instead of shuffling every station-hour.
        positions = clean.station_positions(self.raw_readings, self.start, self.end)
        checkpoint_dir(self.raw_readings.sparkSession)
        return positions.select("station", "lat", "lon").distinct().checkpoint(eager=True)

    @cached_property
    def candidates(self) -> DataFrame:
        return station_district_candidates(self.positions, self.districts, self.tolerance, self.cell)

    @cached_property
    def nearest(self) -> DataFrame:
        return nearest_district_per_station(self.candidates)

    @cached_property
    def parsed(self) -> DataFrame:
        return clean.parse_readings(self.raw_readings, self.start, self.end)

    @cached_property
    def slots(self) -> DataFrame:
        # Replacing earlier deliveries keeps at least one row of every
        # (ts, station), so the dates and hours of the cleaned readings are
        # those of the parsed feed.  One pass over the feed's time column
        # yields both, shrunk map-side by partial aggregation; the result is
        # bounded by the window (days x 24) and checkpointed so the two
        # dimensions do not scan the feed again.
        checkpoint_dir(self.parsed.sparkSession)
        return self.parsed.select("date", "hour").distinct().checkpoint(eager=True)

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.slots, self.holidays)

    @cached_property
    def dim_hour(self) -> DataFrame:
        return build_dim_hour(self.slots)

    @cached_property
    def dim_weather(self) -> DataFrame:
        return build_dim_weather(self.weather)

    @cached_property
    def dim_district(self) -> DataFrame:
        return build_dim_district(self.districts)

    @cached_property
    def dim_station(self) -> DataFrame:
        return build_dim_station(self.nearest, self.dim_district)

    @cached_property
    def star(self) -> DataFrame:
        return star_from_readings(
            self.readings, self.dim_date, self.dim_hour, self.dim_station, self.dim_district, self.dim_weather
        )

    @cached_property
    def places(self) -> DataFrame:
        """Each counter's position and district, with the district's area."""
        located = self.nearest.select("station", "lat", "lon", "district")
        return located.join(self.districts.select("district", "area"), "district", "left")

    def report_rows(self, *parts: str, year: int = None, by_time: bool = False) -> DataFrame:
        """Each named cleaned reading with its calendar attributes and the ``parts`` a report reads.

        "place" adds the counter's position and district, "weather" the weather of the hour;
        what is not asked for is not built.  With ``year``, other years are left out before
        earlier deliveries are replaced.  ``by_time`` deals the rows out by time, for tables stored by year.
        """
        parsed = self.parsed if year is None else self.parsed.where(F.year("ts") == year)
        latest = clean.keep_latest_by_time if by_time else clean.keep_latest_batch
        rows = latest(parsed).where(F.col("station").isNotNull()).withColumns(
            {
                "year": F.year("date"),
                "month": F.month("date"),
                "day": F.dayofmonth("date"),
                "is_weekend": weekend_flag("date"),
                "is_holiday": holiday_flag("date", self.holidays),
                "hour_band": hour_band("hour"),
            }
        )
        if "place" in parts:
            rows = rows.join(broadcast_if_small(self.places), "station", "left")
        if "weather" in parts:
            weather = broadcast_if_small(self.dim_weather.withColumnRenamed("ts", "weather_ts"))
            rows = rows.join(weather, F.col("ts") == F.col("weather_ts"), "left").drop("weather_ts")
        return rows

    @cached_property
    def fact(self) -> DataFrame:
        return fact_from_star(self.star)
