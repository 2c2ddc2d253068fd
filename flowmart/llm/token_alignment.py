"""Aligns the tokens that two tokenizers make of the same texts.

Both token sequences spell out the same bytes.  Wherever a token of each ends at the
same byte, the text is cut; the tokens between two cuts form a group, and every token of
the one tokenizer in a group is linked to every token of the other.  Counted over all
documents, the links tell which token of one vocabulary stands for which of the other.
"""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowmart.llm.packing import BYTE_SYMBOLS
from flowmart.llm.storage import stored

#: A space between two other characters: neither tokenizer ever joins characters across it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
PART_CHARACTERS = 1 << 20
REMEMBERED_LINKS = 1_500_000
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE = 10_000

#: Most links whose counts are sent to every task at once.
SHARED_LINKS = 1_000_000

ALIGNED_FIELDS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"]
ALIGNED = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links array<bigint>, times array<bigint>"
)


def shared_cuts(first_ends: list[int], second_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where two token sequences over the same bytes end together, as numbers of tokens before, 0 included.

    Takes the byte at which each token ends.
    """
    first = dict(zip(first_ends, range(1, len(first_ends) + 1)))
    second = dict(zip(second_ends, range(1, len(second_ends) + 1)))
    shared = sorted(first.keys() & second.keys())
    return np.array([0, *map(first.__getitem__, shared)]), np.array([0, *map(second.__getitem__, shared)])


class Aligner:
    """Aligns texts word by word and remembers the words' alignments.

    ``vocabulary`` is a byte-level ``tokenizers`` JSON file's content, ``pieces`` a
    ``sentencepiece`` model's.  A link is the number first id * size of the second
    vocabulary + second id.
    """

    def __init__(self, vocabulary: str, pieces: bytes):
        self.first = Tokenizer.from_str(vocabulary)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        of_symbol = {chr(symbol): byte for byte, symbol in BYTE_SYMBOLS.items()}
        tokens = map(self.first.id_to_token, range(self.first.get_vocab_size()))
        self.first_bytes = [bytes(of_symbol.get(c, ord(c) & 255) for c in token) for token in tokens]
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.first_names = _names(len(self.first_bytes), ",|")
        self.second_names = _names(len(self.second_bytes), ",;")
        self._forget()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: Per word: tokens of each tokenizer, groups, links, entries in ``links``, and 1 if the bytes differ from the text's.
        self.counts = array("q")
        self.links, self.times = array("q"), array("q")

    def _learn(self, words: list[str]) -> None:
        """Aligns all words at once, as if they were one text."""
        firsts = [e.ids for e in self.first.encode_batch_fast([" " + word for word in words], add_special_tokens=False)]
        seconds = self.second.encode(words, num_threads=1)
        for k, second in enumerate(seconds):
            # Where a tokenizer changes the text, such as composing accents, its tokens cannot be placed.
            if b"".join(map(self.second_bytes.__getitem__, second)) != b" " + words[k].encode():
                firsts[k] = seconds[k] = []
        first, second = _Tokens(firsts, self.first_bytes), _Tokens(seconds, self.second_bytes)
        first.cut, second.cut = shared_cuts(first.byte_ends.tolist(), second.byte_ends.tolist())

        names = np.empty(len(first.ids) + len(second.ids), object)
        names[np.arange(len(first.ids)) + np.repeat(second.cut[:-1], np.diff(first.cut))] = first.named(self.first_names)
        names[np.arange(len(second.ids)) + np.repeat(first.cut[1:], np.diff(second.cut))] = second.named(self.second_names)
        names = names.tolist()
        ends = first.word_ends + second.word_ends
        self.groups += ["".join(names[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

        group_ends = np.searchsorted(first.cut, first.word_ends)
        if (np.diff(first.cut) * np.diff(second.cut)).max(initial=0) > 1000:
            first.merge_repeats()
            second.merge_repeats()
        n = np.diff(first.cut) * np.diff(second.cut)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        width = np.repeat(np.diff(second.cut), n)
        i = np.repeat(first.cut[:-1], n) + inside // width
        j = np.repeat(second.cut[:-1], n) + inside % width
        times = first.times[i] * second.times[j]
        link_ends = np.concatenate(([0], np.cumsum(n)))[group_ends]
        links = np.concatenate(([0], np.cumsum(times)))[link_ends]
        of_words = [first.word_ends, second.word_ends, group_ends, links, link_ends]
        counts = [np.diff(ends, prepend=0) for ends in of_words]
        self.counts.frombytes(np.stack([*counts, counts[0] == 0], axis=1).astype(np.int64).tobytes())
        self.links.frombytes((first.ids[i] * len(self.second_bytes) + second.ids[j]).tobytes())
        self.times.frombytes(times.tobytes())

    def _words(self, text: str) -> list[str]:
        """Names of the text's words in ``known``.  Stretches with other white space start with a space."""
        words = text.split(" ")
        fresh = set(words).difference(self.known)
        if any(not word or word[0].isspace() or word[-1].isspace() for word in fresh):
            words = [" " + word for word in BETWEEN_WORDS.split(text)]
            fresh = set(words).difference(self.known)
        if fresh:
            first = len(self.known)
            fresh = list(fresh)
            self.known.update(zip(fresh, range(first, first + len(fresh))))
            self.fresh += [word[word[0] == " " :] for word in fresh]
        return words

    def align(self, texts: list[str]):
        """Aligns texts that are not empty.

        Returns, per text, (tokens, tokens, groups, links, whether the bytes differ) and the
        groups as text; then (text number, link, times) of all different links, in order.
        """
        if len(self.links) > REMEMBERED_LINKS:
            self._forget()
        self.fresh: list[str] = []
        words = [list(map(self.known.__getitem__, self._words(text))) for text in texts]
        for start in range(0, len(self.fresh), WORDS_AT_ONCE):
            self._learn(self.fresh[start : start + WORDS_AT_ONCE])
        groups = ["".join(map(self.groups.__getitem__, own)) for own in words]

        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.concatenate([np.array(own, np.int64) for own in words])
        counts = np.frombuffer(self.counts, np.int64).reshape(-1, 6)
        ends = np.cumsum(counts[:, 4])
        sums = np.add.reduceat(counts[flat], np.cumsum(sizes) - sizes)
        n = counts[flat, 4]
        places = np.arange(n.sum()) + np.repeat(ends[flat] - np.cumsum(n), n)
        keys = np.frombuffer(self.links, np.int64)[places] if len(places) else np.zeros(0, np.int64)
        times = np.frombuffer(self.times, np.int64)[places] if len(places) else keys
        return sums[:, [0, 1, 2, 3, 5]], groups, *_summed(np.repeat(np.repeat(np.arange(len(words)), sizes), n), keys, times)


class _Tokens:
    """The tokens that one tokenizer makes of many words."""

    def __init__(self, ids: list[list[int]], token_bytes: list[bytes]):
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64)
        self.times = np.ones(len(self.ids), np.int64)
        self.word_ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        self.byte_ends = np.cumsum(np.fromiter(map(len, token_bytes), np.int64, len(token_bytes))[self.ids])
        #: Numbers of tokens before each group, and before the end.
        self.cut = np.zeros(1, np.int64)

    def named(self, names: np.ndarray) -> np.ndarray:
        last = np.zeros(len(self.ids), np.int64)
        last[self.cut[1:] - 1] = 1
        return names[last, self.ids]

    def merge_repeats(self) -> None:
        """Keeps each id once per group, with the times it occurs there."""
        groups = np.repeat(np.arange(len(self.cut) - 1), np.diff(self.cut))
        groups, self.ids, self.times = _summed(groups, self.ids, self.times)
        self.cut = np.searchsorted(groups, np.arange(len(self.cut)))


def _names(size: int, marks: str) -> np.ndarray:
    """Every id as text, followed by the first mark in one row and the second in the other."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in marks], object)


def _summed(owners: np.ndarray, links: np.ndarray, times: np.ndarray):
    """Each different (owner, link) once, in order, with its times summed."""
    order = np.lexsort((links, owners))
    owners, links, times = owners[order], links[order], times[order]
    first = np.flatnonzero(np.r_[True, (owners[1:] != owners[:-1]) | (links[1:] != links[:-1])][: len(links)])
    return owners[first], links[first], np.add.reduceat(times, first) if len(first) else times


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, pieces: bytes) -> Aligner:
    return Aligner(vocabulary, pieces)


def _parts(text: str):
    """A long text in parts that end between words."""
    start = 0
    while len(text) - start > PART_CHARACTERS:
        gap = BETWEEN_WORDS.search(text, start + PART_CHARACTERS)
        if not gap:
            break
        yield text[start : gap.start()]
        start = gap.end()
    yield text[start:]


def _blocks(texts: list[str]):
    """Numbers of consecutive texts of about ``PART_CHARACTERS`` together; empty ones are left out."""
    block, size = [], 0
    for k, text in enumerate(texts):
        if size + len(text) > PART_CHARACTERS and block:
            yield block
            block, size = [], 0
        if text:
            block.append(k)
            size += len(text)
    if block:
        yield block


def _aligned(aligner: Aligner, texts: list[str]) -> pa.StructArray:
    counts, digests, sizes = np.zeros((len(texts), 4), np.int64), [""] * len(texts), np.zeros(len(texts), np.int64)
    all_links, all_times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in _blocks(texts):
        parts = [(k, part) for k in block for part in _parts(texts[k])]
        # Several parts are those of one long text, taken one by one; else every text is a part.
        runs = [[part] for part in parts] if len(parts) > len(block) else [parts]
        found = [aligner.align([part for _, part in run]) for run in runs]
        sums = np.concatenate([f[0] for f in found]) if len(runs) == 1 else sum(f[0] for f in found)
        owners, links, times = (np.concatenate([f[i] for f in found]) for i in (2, 3, 4))
        if len(runs) > 1:
            owners, links, times = _summed(owners, links, times)
        whole = sums[:, 4] == 0
        kept = whole[owners]
        counts[block] = sums[:, :4] * whole[:, None]
        sizes[block] = np.bincount(owners[kept], minlength=len(block))
        all_links.append(links[kept])
        all_times.append(times[kept])
        groups = found[0][1] if len(runs) == 1 else ["".join(f[1][0] for f in found)]
        for k, text, fine in zip(block, groups, whole):
            digests[k] = sha256(text[:-1].encode()).hexdigest() if fine else ""
    offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, np.concatenate(values)) for values in (all_links, all_times)]
    return pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), pa.array(digests, pa.string()), *lists], ALIGNED_FIELDS)


def align_tokens(documents: DataFrame, vocabulary_file: str, pieces_file: str) -> DataFrame:
    """Each document's (doc_id, text) tokens of both tokenizers, aligned and linked.

    A ``tokenizers`` JSON file of a byte-level vocabulary and a ``sentencepiece`` model
    file name the tokenizers; their contents, of fixed size, go to the tasks.  Texts that
    are null or empty, and those that a tokenizer changes, have no tokens.  Repeated rows
    are aligned as often as they occur.

    Returns (doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links, times): ``links``
    are the different pairs of linked ids as first id * size of the second vocabulary +
    second id, ``times`` how often each occurs, and ``groups_sha256`` the digest of all groups'
    ids, written as ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
    """
    with open(vocabulary_file, encoding="utf-8") as vocabulary, open(pieces_file, "rb") as pieces:
        models = documents.sparkSession.sparkContext.broadcast((vocabulary.read(), pieces.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in batches:
            # Links take several times the space of their texts, so few texts' links are held at once.
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                found = _aligned(aligner, [text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *found.flatten()], ["doc_id", *ALIGNED_FIELDS])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(aligned, f"doc_id {doc_id}, {ALIGNED}")


def corpus_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """How many documents hold each link, and whether no other link of its first id is in more.

    Returns (link, documents, best).
    """
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("documents")), "links")
    first = F.floor(F.col("link") / second_size)
    # At most one row for each token of the first vocabulary.
    highest = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("highest"))
    known = counts.withColumn("first", first).join(F.broadcast(highest), "first")
    return known.select("link", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def score_links(documents: DataFrame, vocabulary_file: str, pieces_file: str) -> DataFrame:
    """Aligned documents with how common their links are among all documents.

    Few links make up most occurrences.  Those in so many documents that there can be no more
    than ``SHARED_LINKS`` of them are sent to every task; only occurrences of the others are
    shuffled, and none of these is in enough documents to overload a task.

    Returns the columns of :func:`align_tokens` without ``links`` and ``times``, and
    n_best, the links whose count is the highest of their first id, and count_sum, the sum of
    all links' counts.
    """
    second_size = SentencePieceProcessor(model_file=pieces_file).get_piece_size()
    aligned = stored(align_tokens(documents, vocabulary_file, pieces_file).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = stored(corpus_links(aligned, second_size), "link_counts")
    least = (links.agg(F.sum("documents")).first()[0] or 0) // SHARED_LINKS
    common, rare = links.where(F.col("documents") > least), links.where(F.col("documents") <= least)

    occurring = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("one")).select("row", "one.links", "one.times")
    occurring = occurring.withColumnRenamed("links", "link")
    n_best, count_sum = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)), F.sum(F.col("times") * F.col("documents"))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(n_best.alias("n_best"), count_sum.alias("count_sum"))

    both = summed(occurring.join(F.broadcast(common), "link"))
    if least:
        uncommon = occurring.join(F.broadcast(common.select("link")), "link", "left_anti")
        both = both.union(summed(uncommon.join(rare, "link")))
    sums = both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
