"""Finds documents whose texts are equal but for white space, by grace hashing.

Each map task first merges its own copies, so a text reaches the shuffle once per
task however often it occurs.  After the shuffle each task groups its records in an
open-addressing table that compares whole contents; contents that do not fit wait
in spill files, split by further hash bits, and are grouped from there in turn.
"""

import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
TABLE_BYTES = 48 << 20
SPILL_BITS = 4


class ContentTable:
    """Distinct contents with a merged record each, in a table with linear probing."""

    def __init__(self):
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.records: list[tuple] = []
        self.bytes = 0

    def find(self, hashed: int, content: bytes) -> tuple[int, int]:
        """The entry that holds ``content`` (or -1) and the slot where the search ended."""
        mask = len(self.slots) - 1
        slot = hashed & mask
        while (entry := self.slots[slot]) >= 0:
            if self.hashes[entry] == hashed and self.contents[entry] == content:
                return entry, slot
            slot = (slot + 1) & mask
        return -1, slot

    def add(self, slot: int, hashed: int, content: bytes, record: tuple) -> None:
        self.slots[slot] = len(self.hashes)
        self.hashes.append(hashed)
        self.contents.append(content)
        self.records.append(record)
        self.bytes += len(content) + 200
        if 2 * len(self.hashes) > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for entry, known in enumerate(self.hashes):
                slot = known & (len(self.slots) - 1)
                while self.slots[slot] >= 0:
                    slot = (slot + 1) & (len(self.slots) - 1)
                self.slots[slot] = entry


def merged(a: tuple, b: tuple) -> tuple:
    """Records are (digest, characters, doc_id, rows): the longest original with the least doc_id stays."""
    best = min(a, b, key=lambda r: (-r[1], r[2] is None, r[2] or 0))
    return (*best[:3], a[3] + b[3])


def grouped(records: Iterator[tuple[bytes, tuple]], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[tuple[bytes, tuple]]:
    """One (content, merged record) for each distinct content, holding about ``table_bytes`` at a time."""
    table, spilled = ContentTable(), {}
    for content, record in records:
        hashed = int.from_bytes(record[0][:8], "little")
        entry, slot = table.find(hashed, content)
        if entry >= 0:
            table.records[entry] = merged(table.records[entry], record)
        elif table.bytes < table_bytes:
            table.add(slot, hashed, content, record)
        else:
            part = hashed >> (64 - SPILL_BITS * (level % 15 + 1)) & ((1 << SPILL_BITS) - 1)
            if part not in spilled:
                spilled[part] = tempfile.TemporaryFile()
            pickle.dump((content, record), spilled[part], protocol=5)
    yield from zip(table.contents, table.records)
    del table
    for file in spilled.values():
        with file:
            file.seek(0)
            yield from grouped(_read(file), table_bytes, level + 1)


def _read(file) -> Iterator[tuple[bytes, tuple]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


_RECORD = "digest binary, characters long, doc_id long, n long"


def _batches(groups: Iterator[tuple[bytes, tuple]], with_content: bool) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for content, record in groups:
        held.append((*record, content) if with_content else record)
        size += len(content) + 50
        if size > 8 << 20:
            yield _batch(held, with_content)
            held, size = [], 0
    if held:
        yield _batch(held, with_content)


def _batch(rows: list[tuple], with_content: bool) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["digest", "characters", "doc_id", "n", "content"]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names[: 5 if with_content else 4]
    )


def _merge_own_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups the documents of one task; when the table is full its groups go out and it starts anew."""

    def groups() -> Iterator[tuple[bytes, tuple]]:
        table = ContentTable()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                content = text.encode().translate(None, WHITE_SPACE.encode())
                digest = sha256(content).digest()
                record, hashed = (digest, len(text), doc_id, 1), int.from_bytes(digest[:8], "little")
                entry, slot = table.find(hashed, content)
                if entry >= 0:
                    table.records[entry] = merged(table.records[entry], record)
                    continue
                table.add(slot, hashed, content, record)
                if table.bytes > TABLE_BYTES:
                    yield from zip(table.contents, table.records)
                    table = ContentTable()
        yield from zip(table.contents, table.records)

    yield from _batches(groups(), True)


def _merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[tuple[bytes, tuple]]:
        for batch in batches:
            *record, content = (column.to_pylist() for column in batch.columns)
            yield from zip(content, zip(*record))

    yield from _batches(grouped(records()), False)


def text_groups(documents: DataFrame) -> DataFrame:
    """One row per distinct text of ``documents`` (doc_id, text), white space aside.

    Returns digest (SHA-256 of the text without white space, in UTF-8), characters and
    doc_id of the row that stays (the longest original text, then the least doc_id; a
    null doc_id comes last) and n, the number of rows.  Null text counts as empty.
    """
    local = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_merge_own_copies, f"{_RECORD}, content binary")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return local.repartition(parts, "digest").mapInArrow(_merge_all, _RECORD)


def digest_of(text: str):
    """SHA-256, as bytes, of a text column without white space."""
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document with the document that stays of its group.

    Returns doc_id, keep_id, group_size, kept and digest.  Repeated rows (one doc_id and
    one text) are all marked as kept if theirs is the one that stays.
    """
    groups = text_groups(documents)
    groups = groups.select("digest", "characters", F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"))
    rows = documents.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("own"), digest_of("text").alias("digest"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("own") == F.col("characters"))
    return rows.join(groups, "digest").select("doc_id", "keep_id", "group_size", stays.alias("kept"), "digest")


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row of each text kept, columns unchanged."""
    groups = text_groups(documents).select("digest", "characters", F.col("doc_id").alias("keep_id"))
    rows = documents.select(F.struct("*").alias("row"), digest_of("text").alias("digest"))
    same = F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.coalesce(F.length("row.text"), F.lit(0)) == F.col("characters"))
    return rows.join(groups, "digest").where(same).dropDuplicates(["digest"]).select("row.*")
