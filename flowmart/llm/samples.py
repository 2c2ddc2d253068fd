"""Labelled documents for fitting classifiers, and the fold held out from them."""

from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that classifiers never learn from; a null doc_id does."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents of each label outside the held-out fold, as (doc_id, text, label).

    The same labels always give the same sample.  Its ids are few by that bound, so they
    are sent to where the texts are.  A doc_id with several labels takes the largest.
    """
    known = labels.where(~held_out() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64(F.lit(3), "doc_id")
    chosen = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
