"""Stored warehouse: layers on Parquet, run ledger, full and incremental refresh.

Layout under a root folder::

    raw/      landed feeds (readings partitioned by load_batch)
    ods/      cleaned readings and stations (by load_batch), weather, districts
    mart/     dim_date, dim_hour, dim_weather, dim_district, dim_station,
              fact_reading (by load_batch), station_positions,
              run_ledger (by target_table), batch_log (by load_batch)
    quarantine/  rejected rows and conflicting weather hours

Every table folder holds numbered versions.  A table is replaced by writing
its next version; readers take the newest finished one, so a write that fails
leaves the previous version in use.  Superseded versions are not removed.

A fold only ever keeps readings newer than all stored ones, so it adds one
partition to the large tables and neither reads nor rewrites the others.

A correction of stored readings or facts rewrites only the calendar months it
touches.  It is written beside the table's version (``<table>_revisions``), and
readers take those months from there.
"""

import datetime as _dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from flowmart import config
from flowmart.functions.geometry import boundary_wkt
from flowmart.operators.keys import SINGLE_TASK_ROWS, preserve_keys
from flowmart.operators.upsert import changed_since, upsert_by_key
from flowmart.plans import clean, mart
from flowmart.session import checkpoint_dir, open_partitions

MART_TABLES = ["dim_date", "dim_hour", "dim_weather", "dim_district", "dim_station", "fact_reading"]
ODS_TABLES = ["readings", "weather", "stations", "districts"]
POSITION = ["station", "lat", "lon"]
EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
LEDGER_SCHEMA = T.StructType([T.StructField("target_table", T.StringType()), T.StructField("run_ts", T.TimestampType())])


def default_root(spark: SparkSession, name: str = "warehouse") -> str:
    """A fresh folder for one run's warehouse inside the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "{0}/flowmart-{1}-{2}".format(base, name, uuid.uuid4().hex[:12])


def month_of_ts() -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(F.to_date("ts"), "month")


def in_months(df: DataFrame, months: DataFrame) -> DataFrame:
    """Rows whose ``ts`` lies in one of the months, of which a reporting window has few."""
    return df.join(F.broadcast(months), month_of_ts() == F.col("month_start"), "left_semi")


class Warehouse:
    """Parquet tables of the three layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas = {}
        jvm = spark.sparkContext._jvm
        self._hadoop_path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, layer: str, name: str) -> str:
        return "{0}/{1}/{2}".format(self.root, layer, name)

    def _versions(self, layer: str, name: str, pattern: str) -> list:
        found = self._fs.globStatus(self._hadoop_path("{0}/{1}".format(self.path(layer, name), pattern)))
        return sorted(status.getPath().toString() for status in found or [])

    def _current(self, layer: str, name: str):
        """Folder of the newest finished version, or None."""
        finished = self._versions(layer, name, "v*/_SUCCESS")
        return finished[-1].rsplit("/", 1)[0] if finished else None

    def _next(self, layer: str, name: str) -> str:
        """Folder after all versions begun so far, finished or not."""
        begun = self._versions(layer, name, "v*")
        number = int(begun[-1].rsplit("/v", 1)[1]) + 1 if begun else 1
        return "{0}/v{1:09d}".format(self.path(layer, name), number)

    def exists(self, layer: str, name: str) -> bool:
        return self._current(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """A table's newest finished version, with its revised months."""
        table = self._load(self._current(layer, name))
        finished = self._versions(layer, self._revisions(layer, name), "months/revision=*/_SUCCESS")
        if not finished:
            return table
        folder = self.path(layer, self._revisions(layer, name))

        def revised(part, schema):
            paths = ["{0}/{1}/{2}".format(folder, part, path.split("/")[-2]) for path in finished]
            return self.spark.read.schema(schema).option("basePath", "{0}/{1}".format(folder, part)).parquet(*paths)

        months = revised("months", "month_start date, batches array<int>, revision int")
        newest = months.groupBy("month_start").agg(F.max("revision").alias("revision"), F.max_by("batches", "revision").alias("batches"))
        replaced = (month_of_ts() == F.col("month_start")) & F.array_contains("batches", F.col("load_batch"))
        rows = revised("rows", T.StructType([*table.schema, *months.select("month_start", "revision").schema]))
        rows = rows.join(F.broadcast(newest.drop("batches")), ["month_start", "revision"], "left_semi")
        return table.join(F.broadcast(newest), replaced, "left_anti").unionByName(rows.select(*table.columns))

    def _revisions(self, layer: str, name: str) -> str:
        """Where the current version's revisions are; a new version starts without any."""
        return "{0}_revisions/{1}".format(name, self._current(layer, name).rsplit("/", 1)[1])

    def revise(self, df: DataFrame, layer: str, name: str, months: DataFrame, batches: list) -> None:
        """Store ``df`` as the new content of whole calendar months of a table partitioned by ``load_batch``.

        It takes the place of the months' rows from ``batches``; batches that arrive later
        add to it.  Readers see all of it once it is finished, and nothing before.
        """
        place = self._revisions(layer, name)
        begun = self._versions(layer, place, "rows/revision=*")
        number = int(begun[-1].rsplit("=", 1)[1]) + 1 if begun else 1
        target = lambda part: "{0}/{1}/revision={2:09d}".format(self.path(layer, place), part, number)
        rows = df.withColumn("month_start", month_of_ts()).hint("rebalance", F.col("month_start"))
        rows.write.partitionBy("month_start").parquet(target("rows"))
        months.select("month_start", F.lit(batches).cast("array<int>").alias("batches")).write.parquet(target("months"))

    def _load(self, version: str, part: str = "") -> DataFrame:
        """A version, or one partition of it.  Its columns never change, so files are asked for them once."""
        reader = self.spark.read.option("basePath", version)
        if version in self._schemas:
            return reader.schema(self._schemas[version]).parquet(version + part)
        found = reader.parquet(version + part)
        self._schemas[version] = found.schema
        return found

    def replace(self, df: DataFrame, layer: str, name: str, partition_by=None, gathered: bool = False) -> DataFrame:
        """Write a table whole as its next version and return it as stored.

        Partitions are dealt out by size, so that their files follow the data
        and not the number of tasks.  That moves every row; rows of which each
        task holds few partitions anyway are ``gathered`` and written where they are.
        """
        version = self._next(layer, name)
        if partition_by and gathered:
            with open_partitions(self.spark):
                df.write.partitionBy(*partition_by).parquet(version)
        elif partition_by:
            df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by).parquet(version)
        else:
            df.write.parquet(version)
            self._schemas[version] = df.schema
        return self.read(layer, name)

    def put(self, df: DataFrame, layer: str, name: str, column: str, value) -> DataFrame:
        """Write the one partition of a table where ``column`` is ``value``; return it as stored.

        An earlier content of that partition, such as an interrupted run's,
        is replaced.  The table is created when absent.
        """
        current = self._current(layer, name)
        version = current or self._next(layer, name)
        part = "/{0}={1}".format(column, value)
        df.drop(column).write.mode("overwrite").parquet(version + part)
        if not current:
            self._fs.createNewFile(self._hadoop_path(version + "/_SUCCESS"))
        return self._load(version, part)

    def overwrite_partitions(self, df: DataFrame, layer: str, name: str, partition_by) -> None:
        """Replace, in a stored table, only the partitions present in ``df``."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self._current(layer, name))
        )

    # Run ledger -----------------------------------------------------------

    def record_run(self, table: str, run_ts) -> None:
        """Upsert one ledger row after ``table``'s data is written: a one-line file per table."""
        target = self._hadoop_path("{0}/target_table={1}/run.json".format(self.path("mart", "run_ledger"), table))
        line = json.dumps({"run_us": (run_ts.astimezone(_dt.timezone.utc) - EPOCH) // _dt.timedelta(microseconds=1)})
        out = self._fs.create(target, True)
        out.write(bytearray(line.encode()))
        out.close()

    def ledger(self) -> DataFrame:
        folder = self.path("mart", "run_ledger")
        if not self._fs.exists(self._hadoop_path(folder)):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        stored = self.spark.read.schema("run_us bigint, target_table string").json(folder)
        return stored.select("target_table", F.timestamp_micros("run_us").alias("run_ts"))

    def ledger_time(self, table: str):
        """Scalar column: the table's last run time, or the epoch of no runs."""
        recorded = self.ledger().where(F.col("target_table") == table).select(F.max("run_ts")).scalar()
        return F.coalesce(recorded, F.lit(config.NO_RUN_BEFORE).cast("timestamp"))


def content_mark(df: DataFrame) -> str:
    """Row count and summed row hashes: the same for the same rows in any order."""
    hashes = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return df.agg(F.concat_ws("/", F.count(F.lit(1)).cast("string"), hashes.cast("string"))).first()[0]


def full_refresh(
    warehouse: Warehouse,
    raw_readings: DataFrame,
    raw_weather: DataFrame,
    raw_districts: DataFrame,
    run_ts=None,
    **build_options,
) -> DataFrame:
    """Rebuild the cleaned layer and the mart from the raw feeds in one run.

    Each table is computed from the stored tables before it (a written table
    cuts lineage), replaces its previous version, and each mart table's run
    start time goes to the ledger right after its data is written.  Any
    error stops the run before later tables.  Returns (table_name, n_rows).
    """
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    b = mart.WarehouseBuild(raw_readings, raw_weather, raw_districts, **build_options)
    counts = []

    # Readings arrive soon after their time, so a stretch of time holds few batches.  Dealt out by time,
    # the large tables are moved once: to replace earlier deliveries and to be written by batch.
    readings = clean.stamp_audit_columns(clean.keep_latest_by_time(b.parsed), run_ts)
    readings = warehouse.replace(readings, "ods", "readings", ["load_batch"], gathered=True)
    warehouse.replace(b.weather_conflicts, "quarantine", "weather_conflicts")
    weather = warehouse.replace(clean.stamp_audit_columns(b.weather, run_ts), "ods", "weather")
    delivered = clean.station_positions(raw_readings, b.start, b.end)
    stations = delivered.repartitionByRange("ts").groupBy("station", "lat", "lon", "ts").agg(F.max("load_batch").alias("load_batch"))
    stations = warehouse.replace(clean.stamp_audit_columns(stations, run_ts), "ods", "stations", ["load_batch"], gathered=True)
    districts = warehouse.replace(clean.stamp_audit_columns(b.districts, run_ts), "ods", "districts")
    for name, table in [("readings", readings), ("weather", weather), ("stations", stations), ("districts", districts)]:
        counts.append((name, table))

    def publish(name, df, **placing):
        stored = warehouse.replace(df, "mart", name, **placing)
        warehouse.record_run(name, run_ts)
        counts.append((name, stored))
        return stored

    dim_date = publish("dim_date", mart.build_dim_date(readings, b.holidays))
    dim_hour = publish("dim_hour", mart.build_dim_hour(readings))
    dim_weather = publish("dim_weather", mart.build_dim_weather(weather))
    dim_district = publish("dim_district", mart.build_dim_district(districts))
    positions = warehouse.replace(stations.select(*POSITION).distinct(), "mart", "station_positions")
    candidates = mart.station_district_candidates(positions, districts, b.tolerance, b.cell)
    dim_station = publish("dim_station", mart.build_dim_station(mart.nearest_district_per_station(candidates), dim_district))
    # The stored readings are read batch by batch, and joining small dimensions leaves them where they are.
    facts = mart.fact_from_readings(readings, dim_date, dim_hour, dim_station, dim_weather)
    publish("fact_reading", facts, partition_by=["load_batch"], gathered=True)
    log = b.parsed.groupBy("load_batch").agg(F.max("ts").alias("newest_ts")).withColumns(
        {
            "run_ts": F.lit(run_ts),
            "weather_mark": F.lit(content_mark(raw_weather)),
            "districts_mark": F.lit(content_mark(raw_districts)),
        }
    )
    warehouse.replace(log, "mart", "batch_log", ["load_batch"])

    parts = [t.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n, t in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_star(warehouse: Warehouse) -> DataFrame:
    """The star over the stored mart tables."""
    r = lambda n: warehouse.read("mart", n)
    return mart.star_from_mart(r("fact_reading"), r("dim_date"), r("dim_hour"), r("dim_station"), r("dim_district"), r("dim_weather"))


# Incremental refresh -------------------------------------------------------


def _side_by_side(*steps) -> list:
    """Results of independent steps whose Spark jobs run at the same time."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def upsert_cleaned(warehouse: Warehouse, name: str, cleaned: DataFrame, key: str, run_ts) -> DataFrame:
    """Upsert a small cleaned table, stamping and writing only where rows differ."""
    if not warehouse.exists("ods", name):
        return warehouse.replace(clean.stamp_audit_columns(cleaned, run_ts), "ods", name)
    stored = warehouse.read("ods", name)
    differing = cleaned.subtract(stored.select(*cleaned.columns))
    if differing.isEmpty():
        return stored
    return warehouse.replace(upsert_by_key(stored, clean.stamp_audit_columns(differing, run_ts), [key]), "ods", name)


def _upsert_dimension(warehouse: Warehouse, name: str, members: DataFrame, key: str, id_col: str, bounded: bool) -> DataFrame:
    """Upsert dimension members that are new or differ, keeping existing keys (type 1 dimension)."""
    checkpoint_dir(warehouse.spark)
    if not warehouse.exists("mart", name):
        members = members if bounded else members.checkpoint()
        none = members.limit(0).withColumn(id_col, F.lit(None).cast("bigint"))
        return warehouse.replace(preserve_keys(members, none, key, id_col, distributed=not bounded), "mart", name)
    stored = warehouse.read("mart", name)
    differing = members.subtract(stored.select(*members.columns)).checkpoint()
    n_differing = differing.count()
    if not n_differing:
        return stored
    if n_differing > SINGLE_TASK_ROWS:
        keyed = preserve_keys(differing, stored, key, id_col).select(*stored.columns)
        return warehouse.replace(upsert_by_key(stored, keyed, [key]), "mart", name)
    # One join serves when the new members can be numbered in one task.  Every known member is a group of its own.
    fresh = differing.select(key, F.struct(*differing.columns).alias("_new"))
    both = stored.select(key, F.struct(*stored.columns).alias("_old")).join(fresh, key, "full")
    known = F.col("_old").isNotNull()
    rank = F.row_number().over(Window.partitionBy(known, F.when(known, F.col(key))).orderBy(key))
    number = F.coalesce(F.col("_old")[id_col], F.coalesce(stored.select(F.max(id_col)).scalar(), F.lit(0)) + rank)
    value = lambda c: F.when(F.col("_new").isNull(), F.col("_old")[c]).otherwise(F.col("_new")[c])
    merged = both.select(*[(number if c == id_col else value(c)).alias(c) for c in stored.columns])
    return warehouse.replace(merged, "mart", name)


def publish_dimension(
    warehouse: Warehouse, run_ts, name: str, members: DataFrame, key: str, id_col: str, bounded: bool = True
) -> DataFrame:
    """Upsert a dimension's members, if any are given, and record the run; returns the stored dimension."""
    stored = warehouse.read("mart", name) if members is None else _upsert_dimension(warehouse, name, members, key, id_col, bounded)
    warehouse.record_run(name, run_ts)
    return stored


def publish_stations(
    warehouse: Warehouse, run_ts, known: DataFrame, unseen: DataFrame, every: bool, districts, dim_district, tolerance, cell
) -> DataFrame:
    """Assign counters with an unseen position, or every counter, anew over all their positions.

    The caller stores the unseen positions afterwards, so that an interrupted
    run finds them unseen again.
    """
    positions = known.unionByName(unseen)
    affected = positions if every else positions.join(unseen.select("station").distinct(), "station", "left_semi")
    nearest = mart.nearest_district_per_station(mart.station_district_candidates(affected, districts, tolerance, cell))
    members = nearest.join(dim_district.select("district", "district_id"), "district", "left").select(*POSITION, "district_id")
    return publish_dimension(warehouse, run_ts, "dim_station", members, "station", "station_id", False)


def _batch_state(warehouse: Warehouse, load_batch: int):
    """From the batch log: whether a batch is applied, the newest reading of all others, the last feeds."""
    if not warehouse.exists("mart", "batch_log"):
        return False, None, (None, None)
    own = F.col("load_batch") == load_batch
    row = (
        warehouse.read("mart", "batch_log")
        .agg(
            F.coalesce(F.bool_or(own), F.lit(False)).alias("applied"),
            F.max(F.when(~own, F.col("newest_ts"))).cast("string").alias("newest"),
            F.max_by(F.struct("weather_mark", "districts_mark"), F.struct("run_ts", "load_batch")).alias("feeds"),
        )
        .first()
    )
    return row["applied"], row["newest"], tuple(row["feeds"] or (None, None))


def incremental_refresh(
    warehouse: Warehouse,
    raw_batch: DataFrame,
    raw_weather: DataFrame,
    raw_districts: DataFrame,
    load_batch: int,
    run_ts,
    start=config.WINDOW_START,
    end=config.WINDOW_END,
    tolerance: float = config.DISTRICT_TOLERANCE,
    cell: float = config.SPATIAL_CELL,
    holidays=config.HOLIDAYS,
) -> bool:
    """Fold one arrival batch into an existing (or empty) warehouse.

    Readings not strictly newer than the newest reading of the batches
    applied before are dropped (late rows are lost).  What is kept is newer
    than everything stored, so it can replace no stored (ts, station) and is
    added as the batch's own partition.  Weather and districts are upserted
    whole, unless they are the same as at the last applied batch.  Each mart
    table takes the cleaned rows changed since its ledger time, keeps
    existing surrogate keys and numbers new members after them, and records
    the run right after it is written.

    The batch is logged last.  A batch in the log is skipped; a fold that was
    interrupted is repeated in full, replaces what it had stored, and ends as
    if undisturbed.  Returns whether the batch was applied.
    """
    (applied, newest, feeds), *marks = _side_by_side(
        lambda: _batch_state(warehouse, load_batch), lambda: content_mark(raw_weather), lambda: content_mark(raw_districts)
    )
    if applied:
        return False
    newer = F.lit(True) if newest is None else F.col("ts") > F.lit(newest).cast("timestamp_ntz")
    new_weather, new_districts = marks[0] != feeds[0], marks[1] != feeds[1]
    stamp = lambda df: clean.stamp_audit_columns(df, run_ts)
    add = lambda df, layer, name: warehouse.put(df, layer, name, "load_batch", load_batch)
    publish = lambda *args: publish_dimension(warehouse, run_ts, *args)

    # Rows stamped by this run count as changed even if an interrupted attempt
    # with the same run time has recorded the table.
    def changed(df, table):
        since = F.least(warehouse.ledger_time(table), F.lit(run_ts) - F.expr("INTERVAL 1 MICROSECOND"))
        return changed_since(df, since).drop("insert_time", "update_time")

    # Each feed is cleaned and brings its dimensions up to date beside the others.
    def fold_readings():
        readings = add(stamp(clean.parse_readings(raw_batch, start, end).where(newer)), "ods", "readings")
        dates, hours = mart.build_dim_date(readings, holidays).drop("date_id"), mart.build_dim_hour(readings).drop("hour_id")
        return readings, *_side_by_side(
            lambda: publish("dim_date", dates, "date", "date_id"), lambda: publish("dim_hour", hours, "hour", "hour_id")
        )

    def fold_weather():
        members = None
        if new_weather:
            weather = upsert_cleaned(warehouse, "weather", clean.clean_weather(raw_weather)[0], "ts", run_ts)
            members = mart.build_dim_weather(changed(weather, "dim_weather")).drop("weather_id")
        return publish("dim_weather", members, "ts", "weather_id")

    def fold_districts():
        members = None
        if new_districts:
            districts = upsert_cleaned(warehouse, "districts", clean.clean_districts(raw_districts), "district", run_ts)
            members = changed(districts, "dim_district").select(
                "district", "centre_lat", "centre_lon", "area", boundary_wkt("boundary").alias("boundary_wkt")
            )
        return publish("dim_district", members, "district", "district_id", False)

    stations = clean.station_positions(raw_batch, start, end).where(newer).select(*POSITION, "ts").distinct()

    def find_positions():
        found = stations.select(*POSITION).distinct()
        known = warehouse.read("mart", "station_positions") if warehouse.exists("mart", "station_positions") else found.limit(0)
        return known, found.subtract(known).checkpoint()

    def fold_stations():
        dim_district, (known, unseen) = _side_by_side(fold_districts, find_positions)
        moved = not unseen.isEmpty()
        if new_districts or moved:
            districts = warehouse.read("ods", "districts")
            dim_station = publish_stations(
                warehouse, run_ts, known, unseen, new_districts, districts, dim_district, tolerance, cell
            )
        else:
            dim_station = publish("dim_station", None, "station", "station_id", False)
        return dim_station, known.unionByName(unseen) if moved else None

    checkpoint_dir(warehouse.spark)
    (readings, dim_date, dim_hour), dim_weather, (dim_station, positions), _ = _side_by_side(
        fold_readings, fold_weather, fold_stations, lambda: add(stamp(stations), "ods", "stations")
    )

    def add_facts():
        add(mart.fact_from_readings(readings, dim_date, dim_hour, dim_station, dim_weather), "mart", "fact_reading")
        warehouse.record_run("fact_reading", run_ts)

    log = readings.agg(F.max("ts").alias("newest_ts")).withColumns(
        {"run_ts": F.lit(run_ts), "weather_mark": F.lit(marks[0]), "districts_mark": F.lit(marks[1])}
    )
    _side_by_side(add_facts, lambda: positions and warehouse.replace(positions, "mart", "station_positions"))
    add(log, "mart", "batch_log")
    return True
