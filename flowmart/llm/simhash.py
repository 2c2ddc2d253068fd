"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in at most two bits.

A fingerprint is cut into two halves.  Of two fingerprints that differ in two bits or
fewer, one half differs in one bit at most, so with that bit left out both have the same
half.  Every fingerprint is therefore indexed under each half with each bit left out in turn,
fingerprints that share an entry are joined, and the joined pairs are compared in full.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from flowmart.llm.components import connected_components
from flowmart.llm.storage import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
PART_BYTES = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")

#: Entries with more fingerprints than this are not joined pair by pair.
CROWDED = 64


def _bit_counts(words: list[bytes]) -> np.ndarray:
    """The number of shingles of ``words``, and of those with each bit of their hash set, highest bit first."""
    shingles = zip(*(words[k:] for k in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words] if words else []
    hashes = np.array([xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return np.concatenate(([len(hashes)], bits.sum(axis=0, dtype=np.uint32)))


def _word_runs(text: bytes):
    """The words of a text, a part at a time; each part repeats the words its first shingles begin with."""
    start, words, begun = 0, [], False
    while start < len(text) or not begun:
        gap = SPACE.search(text, start + PART_BYTES)
        end = gap.start() if gap else len(text)
        words = words[1 - SHINGLE_WORDS :] + text[start:end].split()
        start = end
        if len(words) >= SHINGLE_WORDS or (start == len(text) and not begun):
            begun = True
            yield words


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The SimHash of each text's three-word shingles, repeats included, A to Z read as a to z.

    A bit is set if more than half of the shingles' hashes have it.  A text of one or two words
    is one shingle; one without words, or null, has fingerprint 0.
    """
    counts = np.zeros((len(texts), 65), np.int64)
    for k, text in enumerate(texts):
        for words in _word_runs((text.as_py() or "").encode().lower()):
            counts[k] += _bit_counts(words)
    bits = 2 * counts[:, 1:] > counts[:, :1]
    return pa.array(np.packbits(bits, axis=1).view(">i8").ravel().astype(np.int64))


def halves_without_a_bit(value: Column) -> Column:
    """The 64 entries of a fingerprint: each half with each of its bits left out."""
    def entry(k: Column) -> Column:
        half = F.when(k < 32, value).otherwise(F.shiftrightunsigned(value, 32))
        left_out = F.element_at(F.array(*(F.lit(~(1 << k) & 0xFFFFFFFF) for k in range(32))), k % 32 + 1)
        return k.cast("bigint") * (1 << 32) + half.bitwiseAND(left_out)

    return F.transform(F.sequence(F.lit(0), F.lit(63)), entry)


def _one_bit_away(value: Column) -> Column:
    """The fingerprint itself and the 64 that differ from it in one bit."""
    signed = [(1 << k) - (1 << 64 if k == 63 else 0) for k in range(64)]
    return F.array(value, *(value.bitwiseXOR(F.lit(bit).cast("bigint")) for bit in signed))


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the different ``fingerprint`` values at most two bits apart.

    Sharing an entry proposes a pair, which is linked if it is close.  Where an entry is
    crowded, as among thousands of versions of one text, its fingerprints are grouped instead by the values
    one bit away from them: two are at most two bits apart exactly if they have such a value in
    common, so that linking each to the least of its group misses none and needs no pairs.
    """
    entries = fingerprints.select("fingerprint", F.explode(halves_without_a_bit(F.col("fingerprint"))).alias("entry"))
    sharing = entries.withColumn("n", F.count("*").over(Window.partitionBy("entry"))).where("n > 1")
    sharing = stored(sharing, "fingerprint_entries")

    few = sharing.where(F.col("n") <= CROWDED)
    others = few.select("entry", F.col("fingerprint").alias("b"))
    pairs = few.select("entry", F.col("fingerprint").alias("a")).join(others, "entry")
    close = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b")

    crowded = sharing.where(F.col("n") > CROWDED).select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(_one_bit_away(F.col("fingerprint"))).alias("value"))
    least = around.groupBy("value").agg(F.min("fingerprint").alias("a"))
    grouped = around.join(least, "value").where(F.col("a") < F.col("fingerprint")).select("a", F.col("fingerprint").alias("b"))
    return close.union(grouped).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with their fingerprint and the group they belong to.

    Documents are in one group if a chain of fingerprints, each at most two bits from the next,
    connects them; ``component_id`` is the group's smallest ``doc_id``.  Texts without words share
    fingerprint 0 and count like any other.  Copies cost no more than one document, since only
    different fingerprints are compared.  Repeated rows are returned as often as they occur.

    Returns (doc_id, fingerprint, component_id), the fingerprint as a signed 64-bit number.
    """
    known = stored(documents.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    different = stored(known.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "different_fingerprints")
    linked = connected_components(close_fingerprints(different)).withColumnRenamed("node", "fingerprint")
    linked = stored(linked.join(different, "fingerprint"), "linked_fingerprints")
    smallest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = different.join(linked.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint", "left")
    groups = groups.select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return known.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
