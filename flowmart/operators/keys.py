"""Surrogate keys: dense 1-based integers in natural-key order.

Keys are never taken from ``monotonically_increasing_id`` (it depends on the
physical partitioning) and large dimensions are never numbered in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowmart.session import checkpoint_dir

# Row counts up to which numbering in a single task is cheaper than the
# distributed scheme; above it the work is spread over range partitions.
SINGLE_TASK_ROWS = 2_000_000

# Largest dimension (rows) that is broadcast into a join.  Dimension rows
# here are about a hundred bytes, so this keeps broadcasts near 20 MB.
BROADCAST_ROWS = 200_000


def number_small(df: DataFrame, order, id_col: str) -> DataFrame:
    """Number rows 1..n in ``order`` in one task.

    Only for tables with a proven size bound, such as the dates or hours of
    a fixed reporting window.
    """
    return df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def number_distributed(df: DataFrame, order, id_col: str, offset: Column = None, partitions: int = None) -> DataFrame:
    """Number rows 1..n (plus ``offset``) in ``order`` without a single-task sort.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row count of all earlier ranges.  The ranged table is
    checkpointed so both passes see one partition assignment, even when an
    executor is lost and tasks rerun.  The per-range counts have one row per
    partition, a proven bound, so they are broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    before = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before")
    )
    shift = F.lit(0) if offset is None else F.coalesce(offset, F.lit(0))
    numbered = local.join(F.broadcast(before), "_range").withColumn(
        id_col, (F.col("_before") + F.col("_local") + shift).cast("bigint")
    )
    return numbered.drop("_range", "_local", "_before")


def preserve_keys(members: DataFrame, existing: DataFrame, natural_key: str, id_col: str, distributed: bool = True) -> DataFrame:
    """Keep the key of every known member and number new ones after the maximum.

    ``members`` holds the natural keys (and attributes) of the new state;
    ``existing`` holds ``natural_key`` and ``id_col`` of the stored
    dimension.  Known members keep their key; new members get max + 1,
    max + 2, ... in natural-key order.  Members missing from ``members``
    are not returned; merge them back with the stored table if they stay.
    """
    known = existing.select(natural_key, id_col)
    matched = members.join(known, natural_key, "inner")
    fresh = members.join(known, natural_key, "left_anti")
    top = existing.select(F.max(id_col)).scalar()
    if distributed:
        numbered = number_rows(fresh, [natural_key], id_col, offset=top)
    else:
        numbered = fresh.withColumn(
            id_col,
            (F.coalesce(top, F.lit(0)) + F.row_number().over(Window.orderBy(natural_key))).cast("bigint"),
        )
    return matched.unionByName(numbered)


def number_rows(df: DataFrame, order, id_col: str, offset: Column = None, single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Number rows 1..n (plus ``offset``) in ``order``, choosing the plan by size.

    The input is checkpointed (to the shared checkpoint folder, so the count
    and the numbering see the same rows even if its sources are rewritten
    later in the run) and counted; below ``single_task_rows`` one task
    numbers it, above it :func:`number_distributed` spreads the work.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.checkpoint(eager=True)
    if kept.count() > single_task_rows:
        return number_distributed(kept, order, id_col, offset)
    shift = F.lit(0) if offset is None else F.coalesce(offset, F.lit(0))
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    return kept.withColumn(id_col, (F.row_number().over(Window.orderBy(*order)) + shift).cast("bigint"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join only after counting that ``df`` is small.

    Larger tables are returned unhinted, so the join shuffles (and adaptive
    execution splits skewed keys) instead of shipping a huge table to every
    executor.  The table is checkpointed first, so it is computed once.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.checkpoint(eager=True)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
