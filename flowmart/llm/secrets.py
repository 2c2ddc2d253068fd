"""Finds secrets in texts: by patterns, and by how random a string looks.

Two character Markov models are trained, one on strings known to be random (values the
patterns find) and one on ordinary identifiers.  A string that no pattern names is a
secret if its likelihood under the first is far above that under the second.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowmart.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SPAN = pa.struct([("kind", pa.int8()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])

#: Classes of characters: end of string, upper and lower case letters, digits, other.
_CLASS = np.full(128, 63, np.int64)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CLASS[ord("A") : ord("Z") + 1] = np.arange(27, 53)
_CLASS[ord("0") : ord("9") + 1] = np.arange(53, 63)
STATES = 64
PRIOR = 500.0


def strings_in(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of pattern matches, and of long strings outside them as kind 3."""
    spans = []
    if ":" in text or "=" in text:
        spans = [(0, *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found = list(_STRING.finditer(text))
    spans += [(2, m.start() + h.start(), m.start() + h.end(), h[0]) for m in found for h in _HEX.finditer(m[0])]
    named = sorted((start, end) for _, start, end, _ in spans)
    k, reach = 0, 0
    for m in found:
        while k < len(named) and named[k][0] < m.end():
            reach, k = max(reach, named[k][1]), k + 1
        if reach <= m.start():
            spans.append((3, *m.span(), m[0]))
    return sorted(spans, key=lambda span: (span[1], span[0]))


def candidate_strings(text: Column) -> Column:
    """All spans of ``strings_in`` for each whole text, in order; null text counts as empty."""

    @F.arrow_udf("array<struct<kind: tinyint, start: int, end: int, value: string>>")
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "value")
        return pa.array([[dict(zip(names, span)) for span in strings_in(t.as_py() or "")] for t in texts], pa.list_(_SPAN))

    return find(text)


def transitions(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The transition from each character to the next, as one number, and the string it belongs to."""
    data = np.frombuffer("\0".join(["", *strings, ""]).encode("ascii", "replace"), np.uint8)
    state = np.where(data == 0, 0, _CLASS[np.minimum(data, 127)])
    return state[:-1] * STATES + state[1:], np.cumsum(data == 0)[:-1] - 1


class RandomnessModel:
    """Log-likelihood ratio of each transition, random strings against ordinary ones."""

    def __init__(self, counts: np.ndarray):
        """``counts[label]`` has how often each transition occurs in ordinary (0) and random (1) strings.

        Rare transitions lean, with the weight of ``PRIOR`` observations, towards how common the next
        character is in ordinary strings, and towards all characters alike in random ones.
        """
        seen = counts.reshape(2, STATES, STATES)
        usual = seen[0].sum(axis=0) + 0.5
        guess = np.stack([np.tile(usual / usual.sum(), (STATES, 1)), np.full((STATES, STATES), 1 / STATES)])
        likely = np.log((seen + PRIOR * guess) / (seen.sum(axis=2, keepdims=True) + PRIOR))
        self.ratio = (likely[1] - likely[0]).ravel()

    def scores(self, strings: list[str]) -> np.ndarray:
        """The log-likelihood ratio of each whole string."""
        step, owner = transitions(strings)
        return np.bincount(owner, weights=self.ratio[step], minlength=len(strings) + 1)[: len(strings)]


def fit(samples: DataFrame) -> RandomnessModel:
    """Trains both models on all of ``samples`` (value, label): label 1 for random strings, 0 for ordinary ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for label in (0, 1):
                step, _ = transitions(batch.column(0).filter(pa.array(labels == label)).to_pylist())
                total[label] += np.bincount(step, minlength=STATES * STATES)
        place = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "n"])

    counts = np.zeros(2 * STATES * STATES)
    for row in samples.select("value", "label").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row.place] = row.n
    return RandomnessModel(counts.reshape(2, -1))


def find_secrets(documents: DataFrame, least_ratio: float = 12.0) -> DataFrame:
    """Secrets in each document (doc_id, text), each whole text read once.

    ``least_ratio`` is the log-likelihood ratio from which a string of 16 or more
    letters, digits and ``+/_=-`` outside all pattern matches counts as random.  The models are trained on the strings
    found here, each counted once: values of pattern matches as random, all others as
    ordinary, of which a few unknown secrets are too rare to matter.

    Returns doc_id and secrets, an array of (kind, start, end, value) by start and kind;
    kind is the place in ``KINDS``, ends are exclusive and count characters.
    """
    found = stored(documents.select("doc_id", candidate_strings(F.col("text")).alias("spans")), "strings")
    each = found.select(F.explode("spans").alias("s"))
    model = fit(each.select("s.value", (F.col("s.kind") < 3).cast("int").alias("label")).distinct())

    @F.arrow_udf("array<boolean>")
    def random(values: pa.Array) -> pa.Array:
        each = values.to_pylist()
        high = iter(model.scores([value for row in each for value in row]) >= least_ratio)
        return pa.array([[bool(next(high)) for _ in row] for row in each], pa.list_(pa.bool_()))

    marked = found.withColumn("spans", F.arrays_zip("spans", random(F.col("spans.value")).alias("random")))
    kept = F.filter("spans", lambda s: (s["spans"]["kind"] < 3) | s["random"])
    return marked.select("doc_id", F.transform(kept, lambda s: s["spans"]).alias("secrets"))
