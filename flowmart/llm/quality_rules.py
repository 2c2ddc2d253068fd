"""Keeps documents that pass plain counting rules and are mostly content.

The share of content comes from Viterbi decoding of the line labels: the words in
lines labelled as content, of all words.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowmart.llm.line_labels import LineModel, lines_of

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _described(text: Column, model: LineModel) -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in [*_COUNTS, "content_words"]))
    def describe(texts: pa.Array) -> pa.Array:
        columns = {name: [] for name in [*_COUNTS, "content_words"]}
        for lines in lines_of(texts):
            words = (model.labels(lines) * lines.words).cumsum()
            until = words[lines.first[1:] - 1]
            columns["content_words"] += [until[0], *(until[1:] - until[:-1])]
            for name in _COUNTS:
                columns[name] += lines.counts[name].tolist()
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))

    return describe(text)


def checked(
    documents: DataFrame, model: LineModel, least_words: int = 50, most_repeated: float = 0.5, least_content: float = 0.5
) -> DataFrame:
    """Counts and verdict for each document (doc_id, text); null text counts as empty.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols (of #*$%&|<>),
    n_dup_lines (lines with a word that repeat an earlier line), n_repeat_words (words in
    windows of three words that occur twice or more), base_failed (too few words or too
    many repeated ones), content_share and kept.
    """
    found = documents.select("doc_id", _described(F.col("text"), model).alias("d")).select("doc_id", "d.*")
    repeated = F.col("n_repeat_words") > most_repeated * F.col("n_words")
    share = F.when(F.col("n_words") > 0, F.col("content_words") / F.col("n_words")).otherwise(0.0)
    judged = found.withColumn("base_failed", (F.col("n_words") < least_words) | repeated).withColumn("content_share", share)
    kept = ~F.col("base_failed") & (F.col("content_share") >= least_content)
    return judged.withColumn("kept", kept).drop("content_words")
