"""Joins documents whose sets of word n-grams are similar.

Banded MinHash signatures propose groups: each tree labels a document with a few hash
values, and documents that share a tree's prefix may be similar.  All trees use one
prefix length, the longest at which a pair at the threshold meets in some tree with the
wanted probability.  The n-gram sets of each group are then compared in full.
"""

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowmart.llm.components import connected_components
from flowmart.llm.storage import stored
from flowmart.llm.words import blocks, mix, text_bytes, word_edges, word_hashes

TREES = 24
LONGEST_PREFIX = 6
_ORDER = np.uint64(0x100000001B3)


def ngram_sets(texts: pa.Array, words: int):
    """The sorted distinct hashes of each text's word n-grams; of a text with fewer words, one for all of them."""
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets):
        part, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, bounds = word_edges(part, edges)
        hashes = word_hashes(part, starts, ends)
        grams = hashes.copy()
        for k in range(1, words):
            grams[: len(grams) - k] = grams[: len(grams) - k] * _ORDER + hashes[k:]
        grams = mix(grams)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - low >= words:
                yield np.unique(grams[low : high - words + 1])
            elif high > low:
                few = np.full(1, high - low, np.uint64)
                for k in range(low, high):
                    few = few * _ORDER + hashes[k : k + 1]
                yield mix(few)
            else:
                yield np.zeros(0, np.uint64)


@lru_cache(maxsize=1)
def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, (n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(grams: np.ndarray, n: int) -> np.ndarray:
    """The upper halves of the least values of ``grams`` under n multiplications."""
    factors, least = _multipliers(n), np.full(n, ~np.uint64(0))
    for k in range(0, len(grams), 256):
        np.minimum(least, (factors * grams[k : k + 256]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(">u4")


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` meets in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _signature(text: Column, words: int) -> Column:
    """Struct of the n-gram set's digest (null for a text without words) and a signature per tree."""

    @F.arrow_udf("digest binary, trees array<binary>")
    def sign(texts: pa.Array) -> pa.Array:
        digests, trees = [], []
        for grams in ngram_sets(texts, words):
            if len(grams):
                digests.append(blake2b(grams.tobytes(), digest_size=16).digest())
                label = minhashes(grams, TREES * LONGEST_PREFIX).tobytes()
                size = LONGEST_PREFIX * 4
                trees.append([label[k * size : (k + 1) * size] for k in range(TREES)])
            else:
                digests.append(None)
                trees.append(None)
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(trees, pa.list_(pa.binary()))], ["digest", "trees"]
        )

    return sign(text)


def _set_bytes(text: Column, words: int) -> Column:
    @F.arrow_udf("binary")
    def grams_of(texts: pa.Array) -> pa.Array:
        return pa.array([grams.tobytes() for grams in ngram_sets(texts, words)], pa.binary())

    return grams_of(text)


def similarity_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.9999,
    block_sets: int = 1000,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Groups documents (doc_id, text) by the Jaccard similarity of their word n-gram sets.

    Two documents are linked if it is ``threshold`` or more; classes are what links
    connect.  Documents with one n-gram set count once in all comparisons.  Groups of
    more than ``block_sets`` sets are compared block by block in separate tasks, so no
    task holds a whole group, and links are counted, never listed.  Texts with fewer
    than ``words`` words have one n-gram of all their words; texts without a word (or
    null) are linked to nothing.

    Returns one row per input row: doc_id, class_id (the least doc_id of its class),
    n_links (documents linked to it, copies included), kept (whether it is the row its
    class is named for; repeated rows agree) and row_key, a hash of doc_id and text.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    signed = keyed.select("doc_id", "row_key", _signature(F.col("text"), words).alias("s"))
    signed = stored(signed.select("doc_id", "row_key", "s.digest", "s.trees"), "signatures")
    sets = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"), F.count("*").alias("copies")
    )
    sets = stored(sets.select("digest", "first", "first.row_key", "copies"), "sets")

    length = prefix_length(threshold, recall)
    label = F.expr(f"substring(label, 1, {4 * length})")
    places = signed.select(F.xxhash64("digest").alias("place"), F.posexplode("trees").alias("tree", "label"))
    places = places.select(F.xxhash64("tree", label).alias("node"), "place")
    nodes = places.groupBy("node").agg(F.min("place").alias("b"), F.max("place").alias("other")).where("b <> other")
    proposed = places.join(nodes.select("node", "b"), "node").select(F.col("place").alias("a"), "b")
    groups = stored(connected_components(proposed), "groups")

    links = _compare(keyed, sets, groups, threshold, words, block_sets, block_bytes)
    counted = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    joined = connected_components(links.select(F.col("digest").alias("a"), F.col("linked").alias("b")))
    joined = joined.withColumnRenamed("node", "digest").join(counted, "digest").join(sets, "digest")
    least = joined.groupBy("component").agg(F.min("first").alias("stays"))
    linked = stored(joined.join(least, "component").select("digest", "stays", "n_links"), "linked")
    classes = sets.join(linked, "digest", "left").select(
        "digest",
        F.coalesce("stays", "first").alias("stays"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.join(classes, "digest", "left").select(
        "doc_id",
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("row_key") == F.col("stays.row_key"), F.lit(True)).alias("kept"),
        "row_key",
    )


def _compare(keyed, sets, groups, threshold, words, block_sets, block_bytes) -> DataFrame:
    """Rows (digest, n_links, linked) from comparing the sets of each group in blocks.

    ``linked`` is the least set of the same block pair that links connect the set to.
    """
    members = groups.join(sets, groups.node == F.xxhash64(sets.digest)).select("row_key", "digest", "component", "copies")
    texts = keyed.join(members.hint("merge"), "row_key")
    found = texts.select("digest", "component", "copies", _set_bytes(F.col("text"), words).alias("grams"))
    found = stored(found.dropDuplicates(["digest"]), "grams")
    sizes = found.groupBy("component").agg(F.count("*").alias("n"), F.sum(F.length("grams")).alias("bytes"))
    sizes = sizes.select(
        "component", F.ceil(F.greatest(F.col("n") / block_sets, F.col("bytes") / block_bytes)).cast("int").alias("blocks")
    )
    placed = found.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    paired = placed.select(
        "*", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))).alias("pair")
    ).select("component", "pair.low", "pair.high", "block", "digest", "copies", "grams")

    def links(pair: pd.DataFrame) -> pd.DataFrame:
        return linked_sets(pair, threshold)

    return stored(
        paired.groupBy("component", "low", "high").applyInPandas(links, "digest binary, n_links long, linked binary"), "links"
    )


def linked_sets(pair: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compares the sets of one block with each other, or those of two blocks across."""
    pair = pair.sort_values("digest", ignore_index=True)
    sets = [np.frombuffer(grams, np.uint64) for grams in pair["grams"]]
    sizes = np.array(list(map(len, sets)))
    common = _intersections(sets, sizes)
    alike = common / (sizes[:, None] + sizes - common) >= threshold
    if pair["low"].iloc[0] != pair["high"].iloc[0]:
        side = (pair["block"] == pair["low"]).to_numpy()
        alike &= side[:, None] != side
    np.fill_diagonal(alike, False)
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label
        label = np.array([min(before[i], before[row].min(initial=before[i])) for i, row in enumerate(alike)])
        label = label[label]
    digests = pair["digest"].to_numpy()
    return pd.DataFrame({"digest": digests, "n_links": alike @ pair["copies"].to_numpy(), "linked": digests[label]})


def _intersections(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """How many n-grams each two sets share, as a product of the 0/1 table of n-grams in several sets."""
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    number = np.cumsum(count > 1) - 1
    gram, owner = number[gram[shared]], owner[shared]
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        low, high = np.searchsorted(gram, [first, first + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[low:high], gram[low:high] - first] = 1
        common += table @ table.T
    common[np.diag_indices(len(sets))] = sizes
    return common


def without_near_duplicates(documents: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """The documents with one of each similarity class kept, columns unchanged.

    The row with the least doc_id stays; of repeated rows, one.
    """
    dropped = stored(similarity_classes(documents, threshold, words).where("NOT kept").select("row_key").distinct(), "dropped")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return rows.join(dropped, "row_key", "left_anti").dropDuplicates(["row_key"]).select("row.*")
