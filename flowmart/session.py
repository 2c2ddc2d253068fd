"""Spark session settings the warehouse jobs are tuned for."""

import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit the warehouse jobs on any cluster: adaptive execution
# re-plans joins and partition counts from runtime sizes, splits skewed
# partitions (one counter site can hold a large share of all readings), and
# broadcasts a join side only when its measured size is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = None, app_name: str = "flowmart", conf: dict = None) -> SparkSession:
    """A session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def open_partitions(spark: SparkSession, count: int = 200):
    """Tables written inside the block by partition keep up to ``count`` partitions open in a task.

    So a task need not hold and sort all its rows first.  Where more partitions
    than that meet in one task, it sorts the rest of its rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(count))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session.  Only a local-mode session without one
    gets a fresh private folder, so single-machine runs still work; on a
    cluster a missing setting is an error rather than a silent local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="flowmart-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
