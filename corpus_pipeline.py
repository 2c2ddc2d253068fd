"""Turns a raw document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it leaves, columns
unchanged; the last returns the place of every piece of text in the sequences.  Between
stages the documents are stored, so a lost executor costs only the stage it was in.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowmart.llm import exact_duplicates, mixing, near_duplicates, packing, toxicity
from flowmart.llm.jobs import vocabulary_file
from flowmart.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents scored 0.5 or more by a classifier learnt from the folder's labels."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return exact_duplicates.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group linked by sharing most of their five-word sequences."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its target share of words."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sequence of every piece of text and its place there."""
    return packing.packed_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
