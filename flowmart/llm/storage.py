"""Intermediate tables in the shared folder the cluster names for checkpoints."""

import uuid

from pyspark.sql import DataFrame

from flowmart.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage, so later steps neither repeat the work nor lose it with
    an executor, and gives the optimizer the table's real size.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
