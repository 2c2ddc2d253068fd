"""Scores documents by how much more they resemble a target domain than text in general.

Two bigram models are counted over all target texts and all documents.  They share one
vocabulary (every word of either) and one smoothing, and the general model's counts are
scaled to the target's size, so that a difference in loss comes from the text alone.

Words and pairs are told apart by 64-bit hashes and there is no bound on their number.
Documents are dealt into chunks.  Each chunk sends every gram it has once, with its
count, to the part of all grams that it belongs to; the part adds the counts up and
answers each chunk with the sums, in the order of the chunk's sorted grams.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from flowmart.llm.words import blocks, mix, text_bytes, word_edges, word_hashes

#: Words of a chunk of documents, about; as many chunks as parts, and not too few to share the work.
CHUNK_WORDS, FEWEST_PARTS = 1 << 21, 64
#: Words scored at a time, about; a longer text stands alone.
SCORED_WORDS = 1 << 16
_NEXT = np.uint64(0xA0761D6478BD642F)
_LEAD = np.uint64(0xE7037ED1A0B428DB)


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of the words of each block of texts, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    for a, b in blocks(offsets):
        part, edges = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts, ends, bounds = word_edges(part, edges)
        yield word_hashes(part, starts, ends), np.diff(bounds)


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three rows of hashes (each word, the word before it as a predecessor, the pair), and the words of each text.

    The first word of a text follows the end-of-text mark, hash 0.
    """
    grams, sizes = [np.zeros((3, 0), np.uint64)], [np.zeros(0, np.int64)]
    for words, size in hashed_words(texts):
        before = np.zeros_like(words)
        before[1:] = words[:-1]
        before[(np.cumsum(size) - size)[size > 0]] = 0
        grams.append(np.stack((words, mix(before + _LEAD), mix(before * _NEXT + words))))
        sizes.append(size)
    return np.concatenate(grams, axis=1), np.concatenate(sizes)


def vocabulary(documents: DataFrame, target: DataFrame) -> tuple[int, int, int]:
    """The number of different words in both together, of all words in ``documents`` and of all in ``target``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words for words, _ in hashed_words(batch.column(0))]
            if words:
                found, n = np.unique(np.concatenate(words), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    general, wanted = (df.select("text").mapInArrow(count, "word long, n long") for df in (documents, target))
    both = general.withColumn("wanted", F.lit(0)).union(wanted.select("word", F.lit(0), "n"))
    words = both.groupBy("word").agg(F.sum("n").alias("n"), F.sum("wanted").alias("wanted"))
    return tuple(n or 0 for n in words.agg(F.count("*"), F.sum("n"), F.sum("wanted")).first())


def _first_ones(ordered: np.ndarray) -> np.ndarray:
    """Whether each of some sorted values differs from the one before it."""
    return np.concatenate((np.ones(len(ordered[:1]), bool), ordered[1:] != ordered[:-1]))


def _places(values: np.ndarray) -> np.ndarray:
    """The place of each value among the different ones in order, in a fraction of the memory of ``np.unique``."""
    order = np.argsort(values)
    first = _first_ones(values[order])
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    return place


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: sorted or small values compress well so."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel() for data in column.to_pylist()]


def _counted(texts: pa.Array, chunk: int | None, parts: int) -> pa.Table:
    """The different grams of ``texts`` with their counts, a row for each part that has any."""
    grams = word_grams(texts)[0].ravel()
    grams.sort()
    first = np.flatnonzero(_first_ones(grams))
    grams, n = grams[first], np.diff(first, append=len(grams))
    edges = np.searchsorted(grams, np.array([(k << 64) // parts for k in range(parts)], np.uint64))
    edges = np.append(edges, len(grams)).tolist()
    some = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    return pa.table({
        "chunk": pa.array([chunk] * len(some), pa.int64()),
        "part": pa.array([k for k, _, _ in some], pa.int64()),
        "grams": pa.array([_packed(grams[a:b]) for _, a, b in some], pa.binary()),
        "n": pa.array([_packed(n[a:b]) for _, a, b in some], pa.binary()),
    })


def _summed(table: pa.Table) -> pa.Table:
    """Answers each chunk with how often its grams of one part occur in the target and in all documents."""
    chunks, edges = table["chunk"].to_pylist(), np.cumsum([0, *pc.binary_length(table["grams"]).to_pylist()]) // 8
    place = _places(np.concatenate(_unpacked(table["grams"], np.uint64)))
    wanted = np.repeat([chunk is None for chunk in chunks], np.diff(edges))
    n = np.concatenate(_unpacked(table["n"], np.int64))
    near, far = (np.bincount(place, n * own).astype(np.int64)[place] for own in (wanted, ~wanted))
    some = [(k, edges[k], edges[k + 1]) for k, chunk in enumerate(chunks) if chunk is not None]
    return pa.table({
        "chunk": pa.array([chunks[k] for k, _, _ in some], pa.int64()),
        "part": pa.array([table["part"][0].as_py()] * len(some), pa.int64()),
        "near": pa.array([_packed(near[a:b]) for _, a, b in some], pa.binary()),
        "far": pa.array([_packed(far[a:b]) for _, a, b in some], pa.binary()),
    })


def losses(word, before, pair, total, vocabulary: int, scale: float = 1.0, prior: float = 50.0, even: float = 0.5) -> np.ndarray:
    """-log p of words by their counts: pairs are backed by single words and those by an even spread."""
    single = (word * scale + even) / (total * scale + even * vocabulary)
    return -np.log((pair * scale + prior * single) / (before * scale + prior))


def cross_entropy_difference(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Mean loss per word of each document (doc_id, text) under both models.

    ``target`` (text) is the domain looked for.  ``documents`` are the general text; each
    is scored as if the general model had not seen it.

    Returns doc_id, n_words, target_loss, general_loss and difference (target_loss less
    general_loss: the lower, the closer to the target).  Without words, all are 0.
    """
    different, all_words, target_words = vocabulary(documents, target)
    scale = max(target_words, 1) / max(all_words, 1)
    parts = max(FEWEST_PARTS, -(-all_words // CHUNK_WORDS))

    def count_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _counted(batch.column(0), None, parts).to_batches()

    def count_chunk(chunk: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _counted(table["text"].combine_chunks(), chunk[0].as_py(), parts)

    def score(table: pa.Table, sums: pa.Table) -> pa.Table:
        grams, size = word_grams(table["text"].combine_chunks())
        place = _places(grams.ravel()).reshape(grams.shape)
        del grams
        sums = sums.sort_by("part")
        near, far = (np.concatenate([np.zeros(0, np.int64), *_unpacked(sums[name], np.int64)]) for name in ("near", "far"))
        edges, means = np.cumsum([0, *size]), np.zeros((2, len(size)))
        for a, b in blocks(edges, SCORED_WORDS):
            some, here = size[a:b], place[:, edges[a] : edges[b]]
            owner = np.repeat(np.arange(b - a), some)
            _, own, n = np.unique(owner * len(far) + here, return_inverse=True, return_counts=True)
            close = losses(*near[here], target_words, different)
            general = losses(*(far[here] - n[own].reshape(here.shape)), all_words - some[owner], different, scale)
            means[:, a:b] = [np.bincount(owner, loss, b - a) / np.maximum(some, 1) for loss in (close, general)]
        return pa.table([table["doc_id"], pa.array(size), *map(pa.array, means)], names=["doc_id", "n_words", "target_loss", "general_loss"])

    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("chunk")
    # Dealt once: counting and scoring read the same shuffled texts.
    chunks = documents.select(chunk, "doc_id", "text").repartition("chunk")
    schema = "chunk long, part long, grams binary, n binary"
    counts = chunks.groupBy("chunk").applyInArrow(count_chunk, schema).union(target.select("text").mapInArrow(count_target, schema))
    sums = counts.groupBy("part").applyInArrow(_summed, "chunk long, part long, near binary, far binary")
    result = StructType([documents.schema["doc_id"]]).add("n_words", LongType()).add("target_loss", DoubleType()).add("general_loss", DoubleType())
    scored = chunks.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInArrow(score, result)
    return scored.withColumn("difference", F.col("target_loss") - F.col("general_loss"))
