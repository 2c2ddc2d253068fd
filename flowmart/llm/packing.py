"""Packs tokenised documents into training sequences of a fixed length.

Hierarchical residual packing: every partition packs its own pieces best-fit,
sequences that are nearly full are final, and the underfull rest goes, each
sequence as one item, to fewer and fewer tasks for further best-fit rounds.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from flowmart.llm.storage import stored
from flowmart.llm.words import blocks, text_bytes

CAPACITY = 2048
END_OF_DOCUMENT = b"\0\0\0\0"
#: Words kept between blocks of texts, and the size of a block: the larger, the more often a word repeats in it.
REMEMBERED_WORDS, ENCODED_BYTES = 300_000, 4 << 20

#: Byte-level vocabularies write each byte as one visible character: itself, or the next from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SYMBOLS = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}
SPACE_SYMBOL = chr(BYTE_SYMBOLS[ord(" ")])


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The tokenizer never joins characters across a single space that stands between
    two other characters, so such words are encoded once and remembered.  Texts with
    any other white space next to a space are encoded whole.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; Arrow splits the texts, tells their words apart and joins the ids."""
        parts = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(parts).to_numpy()
        first, words = np.cumsum(sizes) - sizes, parts.flatten()
        later = np.ones(len(words), bool)
        later[first] = False
        coded = words.filter(pa.array(later)).dictionary_encode()
        different, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        self._learn([word for word in different if word not in self.known])
        ids = [self.known.get(word) for word in different]
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes - 1)
        whole = np.zeros(len(texts), bool)
        whole[owner[np.array([known is None for known in ids], bool)[place]]] = True
        heads = words.take(pa.array(first)).to_pylist()
        for k, head in enumerate(heads):
            whole[k] |= sizes[k] > 1 and head[-1:].isspace()
            if whole[k]:
                heads[k] = texts[k].as_py()
        # What stands at each word: its ids, nothing where the text is encoded whole, or the ids of a text's head.
        entries = pa.array([known or b"" for known in ids] + [b""] + self._ids(heads), pa.large_binary())
        entry = np.empty(len(words), np.int32)
        entry[later] = np.where(whole[owner], len(ids), place)
        entry[first] = np.arange(len(ids) + 1, len(entries))
        _, offsets, data = entries.take(pa.array(entry)).buffers()
        edges = np.frombuffer(offsets, np.int64)[np.append(first, len(words))]
        if len(self.known) > 1.5 * REMEMBERED_WORDS:
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS))
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(edges), data])

    def _learn(self, words: list[str]) -> None:
        """Encodes words without white space at an end; a last mark after a letter or digit is always apart."""
        words = [word for word in words if word and not word[0].isspace() and not word[-1].isspace()]
        marked = {word for word in words if len(word) > 1 and word[-1] in ".,;:!?" and word[-2].isalnum()}
        plain = list({word[:-1] if word in marked else word for word in words}.difference(self.known))
        letters = [word for word in plain if word.isalpha()]
        self.known.update(zip(letters, map(self._letter_ids, letters)))
        mixed = [word for word in plain if not word.isalpha()]
        self.known.update(zip(mixed, self._ids([" " + word for word in mixed])))
        marks = dict(zip(".,;:!?", self._ids(list(".,;:!?"))))
        self.known.update((word, self.known[word[:-1]] + marks[word[-1]]) for word in marked)

    def _letter_ids(self, word: str) -> bytes:
        """Ids of a space and a word of letters only, which the vocabulary never splits before merging."""
        if word.isascii():
            symbols = SPACE_SYMBOL + word
        else:
            symbols = (" " + word).encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def token_ids(text: Column, vocabulary_file: str, spark) -> Column:
    """The text's token ids, four little-endian bytes each; null text counts as empty.

    ``vocabulary_file`` is a ``tokenizers`` JSON file on the submitting machine; its
    content (a fixed size) goes to the tasks, so other machines need no copy.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, texts = _encoder(vocabulary.value), texts.fill_null("")
        parts = blocks(text_bytes(texts)[1], ENCODED_BYTES)
        return pa.concat_arrays([pa.array([], pa.binary()), *(encoder.encode(texts[a:b]).cast(pa.binary()) for a, b in parts)])

    return encode(text)


def token_pieces(documents: DataFrame, vocabulary_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most ``capacity`` tokens, id 0 after each document.

    Only documents longer than that are cut; all their pieces but the first are full.
    Repeated rows are packed as often as they occur.

    Returns (doc_id, piece, start, length, ids), ids as four little-endian bytes each.
    """
    ids = F.concat(token_ids(F.col("text"), vocabulary_file, documents.sparkSession), F.lit(END_OF_DOCUMENT))
    whole = documents.select("doc_id", ids.alias("ids")).withColumn("n", (F.length("ids") / 4).cast("long"))
    last = F.floor((F.col("n") - 1) / capacity)
    cut = whole.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"), last.alias("last"))
    begin = F.greatest(F.lit(0), F.col("n") - (F.col("last") - F.col("piece") + 1) * capacity)
    end = F.col("n") - (F.col("last") - F.col("piece")) * capacity
    return cut.select("doc_id", F.col("piece").cast("int"), begin.alias("start"), (end - begin).alias("length"), "ids").select(
        "doc_id", "piece", "start", "length", F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids")
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there: largest items first, each into the fullest bin that takes it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = n = 0  # bit s of spaces: some bin has s places left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            chosen, space, n = n, capacity, n + 1
        bins[item], offsets[item] = chosen, capacity - space
        if space > size:
            with_space[space - size].append(chosen)
            spaces |= 1 << (space - size)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, nearly_full: float = 0.998, task_rows: int = 500_000) -> DataFrame:
    """Places every row of ``pieces`` in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a column ``length`` (1 to ``capacity``) and any others, which stay.
    Each task holds at most about ``task_rows`` rows at a time.  A round's underfull
    sequences meet in as few tasks as that allows, fewer each time, until one task has
    seen them all or a round saves under one in two hundred of them.

    Returns the rows with sequence_id and offset; places in a sequence have no gaps.
    """
    clashing = {"sequence_id", "offset"} & set(pieces.columns)
    if clashing:
        raise ValueError(f"pieces already have columns {sorted(clashing)}")
    open_rows = pieces.select("*", F.lit(None).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    final, tasks, level, before = [], None, 0, None
    while True:
        packed = stored(_round(open_rows, capacity, task_rows, level), "packing")
        full = F.col("_filled") >= int(capacity * nearly_full)
        left, parts = packed.where(~full).agg(F.sum((F.col("offset") == 0).cast("long")), F.count("*")).first()
        merged_all = tasks == 1 and parts <= task_rows
        if not left or merged_all or (before and left > 0.995 * before):
            return _union([*final, packed]).drop("_filled")
        final.append(packed.where(full))
        tasks = -(-parts // task_rows)
        open_rows = packed.where(~full).drop("_filled").repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id")
        before, level = left, level + 1


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def _round(rows: DataFrame, capacity: int, task_rows: int, level: int) -> DataFrame:
    """One best-fit round per task over sequences (or still single pieces) as items."""

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = (level << 56) + (TaskContext.get().partitionId() << 32)
        for held in _gathered(batches, task_rows):
            if held["sequence_id"].isna().any():
                item, base = np.arange(len(held)), 0
            else:
                item, base = pd.factorize(held["sequence_id"])[0], held["offset"].to_numpy()
            sizes = np.bincount(item, weights=held["length"].to_numpy()).astype(np.int64)
            bins, offsets = best_fit(sizes, capacity)
            filled = np.bincount(bins, weights=sizes).astype(np.int64)
            yield held.assign(sequence_id=first + bins[item], offset=offsets[item] + base, _filled=filled[bins[item]])
            first += len(filled)

    schema = StructType([*rows.schema.fields, StructField("_filled", LongType())])
    return rows.mapInPandas(pack_task, schema)


def _gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The batches joined to frames of about ``rows`` rows that end between sequences.

    The rows of a sequence follow each other; those of the last one wait for the next frame.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= rows:
            whole = pd.concat(held, ignore_index=True)
            last = whole["sequence_id"].iloc[-1]
            same = whole["sequence_id"] == last
            held = [whole[same]] if same.any() and not same.all() else []
            yield whole[~same].reset_index(drop=True) if held else whole
    if held:
        yield pd.concat(held, ignore_index=True)


def packed_documents(documents: DataFrame, vocabulary_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece of ``documents`` (doc_id, text) in training sequences.

    Tokens are counted and checksummed here and not moved; ``token_pieces`` gives the same
    pieces with their ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = token_pieces(documents, vocabulary_file, capacity)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), capacity)
