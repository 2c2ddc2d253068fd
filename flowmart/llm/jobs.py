"""The operators applied to a folder of Parquet tables: one function per job, taking (spark, folder)."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowmart.llm import exact_duplicates, language_scores, line_labels, mixing, near_duplicates, packing, quality_rules, quality_scores, secrets, simhash, token_alignment, toxicity
from flowmart.llm.samples import held_out


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces_file() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.packed_documents(_table(spark, folder, "documents"), vocabulary_file())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit(documents, _table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of those with its text (white space aside) stays."""
    groups = exact_duplicates.duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of similar documents and the number of its links."""
    return near_duplicates.similarity_classes(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes of each document."""
    mix = mixing.mixture(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the rules and is mostly content."""
    documents = _table(spark, folder, "documents")
    return quality_rules.checked(documents, line_labels.fit(documents, _table(spark, folder, "labels"), joined=True))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    model = line_labels.fit(documents, _table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_scores.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and where patterns or their look give them away."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, secrets.KINDS))

    def listed(spans):
        named = F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"].cast("int")), s["start"], s["end"]))
        return F.array_join(named, ",")

    def counted(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", counted(0).alias("n_assign"), counted(1).alias("n_access"), counted(2).alias("n_hex"),
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def score_conversational_language(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer the language of every document is to conversations than to documents in general."""
    return language_scores.cross_entropy_difference(_table(spark, folder, "documents"), _table(spark, folder, "conversations"))


def group_similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document, and the smallest document of its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are."""
    scored = token_alignment.score_links(_table(spark, folder, "documents"), vocabulary_file(), pieces_file())
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
