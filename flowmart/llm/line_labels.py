"""A linear-chain conditional random field over the lines of documents.

Every line is good (1) or bad (0).  A line's evidence comes from its own shape, from
repetition in its document and from the lines before and after it; transition weights
tie the labels of neighbours.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowmart.llm.samples import labelled_sample
from flowmart.llm.words import blocks, mix, text_bytes, word_edges, word_hashes

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_LOUD = np.isin(np.arange(256), [ord(c) for c in "!?"])
_NUMBER = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Lines:
    """The lines of a block of texts with their features, and counts of each text."""

    first: np.ndarray  # n + 1 offsets of the texts' lines
    features: np.ndarray
    words: np.ndarray  # of each line
    counts: dict[str, np.ndarray]  # of each text


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between each two edges that follow each other."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[edges])


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more with one owner, and which of them came earlier too."""
    keys = mix(keys ^ (owner.astype(np.uint64) * _NUMBER))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = again[order[1:][same]] = True
    return twice, again


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Splits texts at line feeds and describes every line; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    first = np.append(np.searchsorted(breaks, offsets[:-1]) + np.arange(len(offsets) - 1), len(starts))
    ends = np.append(starts[1:] - 1, len(data))
    last_lines = first[1:] - 1
    ends[last_lines] = offsets[1:]
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))

    word_starts, word_ends, text_words = word_edges(data, offsets)
    hashes = word_hashes(data, word_starts, word_ends)
    words_until = np.searchsorted(word_starts, np.append(starts, len(data)))
    words_until[-1] = len(word_starts)
    words = np.diff(words_until)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(text_words))

    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        inside = owner[2:] == owner[:-2]
        windows = (hashes[:-2] * _NUMBER + hashes[1:-1]) * _NUMBER + hashes[2:]
        places = np.flatnonzero(inside)
        places = places[_repeated(windows[places], owner[places])[0]]
        for shift in range(3):
            covered[places + shift] = True
    doubled = np.zeros(len(hashes), bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])

    with_word = np.flatnonzero(words > 0)
    again = np.zeros(len(starts), bool)
    again[with_word] = _repeated(word_hashes(data, starts[with_word], ends[with_word]), text_of[with_word])[1]

    edges = np.append(starts, len(data))
    size, some = np.maximum(ends - starts, 1), np.maximum(words, 1)
    own = np.column_stack([
        np.sqrt(_sums(_SYMBOL[data], edges) / size),
        np.sqrt(_sums(_LOUD[data], edges) / size),
        np.sqrt(_sums(_CAPITAL[data], edges) / size),
        np.sqrt(_sums(_DIGIT[data], edges) / size),
        _sums(doubled, words_until) / some,
        _sums(covered, words_until) / some,
        again,
    ])
    shape = np.column_stack([np.ones(len(starts)), words == 0, np.log1p(words) / 5, np.minimum(size / some, 20) / 10])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = after[last_lines] = 0
    letters = ((data & 0xC0) != 0x80) & ~np.isin(data, [9, 10, 11, 12, 13, 32])
    counts = {
        "n_words": np.diff(text_words),
        "word_chars": _sums(letters, offsets),
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": _sums(again, first),
        "n_repeat_words": _sums(covered, text_words),
    }
    return Lines(first, np.column_stack([shape, own, before, after]).astype(np.float32), words, counts)


def lines_of(texts: pa.Array):
    """The texts of a column as blocks of lines."""
    data, offsets = text_bytes(texts)
    for a, b in blocks(offsets):
        yield read_lines(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


class _Steps:
    """Walks many sequences at once: step t yields the places of the t-th line of all that have one."""

    def __init__(self, first: np.ndarray):
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        self.starts, self.lasts = first[:-1][order], first[1:][order] - 1
        self.active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=1)), side="left")

    def __iter__(self):
        return ((self.starts[:n] + t) for t, n in enumerate(self.active.tolist()))


@dataclass(frozen=True)
class LineModel:
    """``weights``: evidence for the good label by feature; ``ties[a][b]``: weight of label b after label a."""

    weights: tuple[float, ...]
    ties: tuple[tuple[float, float], tuple[float, float]]

    def _evidence(self, lines: Lines) -> np.ndarray:
        good = lines.features @ np.array(self.weights, np.float32)
        return np.column_stack([np.zeros(len(good)), good]).astype(np.float64)

    def marginals(self, lines: Lines) -> np.ndarray:
        """The probability of each line to be good, by the forward-backward algorithm."""
        return forward_backward(self._evidence(lines), np.array(self.ties), lines.first)[0]

    def labels(self, lines: Lines) -> np.ndarray:
        """The likeliest labels of whole documents, by the Viterbi algorithm."""
        evidence, ties = self._evidence(lines), np.array(self.ties)
        best, came = evidence.copy(), np.zeros(evidence.shape, np.int8)
        steps = list(_Steps(lines.first))
        for at in steps[1:]:
            options = best[at - 1][:, :, None] + ties
            came[at] = options.argmax(axis=1)
            best[at] += options.max(axis=1)
        label = np.zeros(len(best), np.int8)
        label[lines.first[1:] - 1] = best[lines.first[1:] - 1].argmax(axis=1)
        for at in reversed(steps[1:]):
            label[at - 1] = came[at, label[at]]
        return label


def forward_backward(evidence: np.ndarray, ties: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 for each line, and the expected number of each pair of neighbouring labels."""
    steps = list(_Steps(first))
    ahead, behind, pairs = evidence.copy(), np.zeros_like(evidence), np.zeros((2, 2))
    for at in steps[1:]:
        options = ahead[at - 1][:, :, None] + ties
        ahead[at] += np.logaddexp(options[:, 0], options[:, 1])
    whole = np.logaddexp(*ahead[first[1:] - 1].T)
    whole = np.repeat(whole, np.diff(first))
    for at in reversed(steps[1:]):
        options = ties + (evidence[at] + behind[at])[:, None, :]
        behind[at - 1] = np.logaddexp(options[:, :, 0], options[:, :, 1])
        pairs += np.exp(ahead[at - 1][:, :, None] + options - whole[at, None, None]).sum(axis=0)
    return np.exp(ahead[:, 1] + behind[:, 1] - whole), pairs


def _joined(sample: DataFrame) -> DataFrame:
    """The texts of ``sample`` (doc_id, text, label) dealt into longer ones, about two in each, as lists of parts."""
    groups = max(1, sample.count() // 2)
    part = F.struct(F.xxhash64(F.lit(7), "doc_id").alias("place"), "label", "text")
    dealt = sample.groupBy(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(groups)).alias("group"))
    return dealt.agg(F.array_sort(F.collect_list(part)).alias("parts")).select("parts")


def fit(
    documents: DataFrame, labels: DataFrame, per_class: int = 2500, steps: int = 150, penalty: float = 1e-3, joined: bool = False
) -> LineModel:
    """Learns from ``labels`` (doc_id, quality) outside the held-out fold.

    ``per_class`` bounds the documents of each label that are read for fitting.  A
    document's label is taken for all of its lines.  So labels never change within a
    document; with ``joined``, documents are put together into longer texts first, from
    which the model also learns how they change where a text mixes good and bad lines.
    With one class only, every line gets that class; without labels, every line is good.
    """
    sample = labelled_sample(documents, labels, "quality", per_class).withColumn("text", F.coalesce("text", F.lit("")))
    sample = _joined(sample) if joined else sample.select(F.array(F.struct("label", "text")).alias("parts"))

    @F.arrow_udf("array<array<float>>")
    def described(texts: pa.Array) -> pa.Array:
        found = ((lines.features, a, b) for lines in lines_of(texts) for a, b in zip(lines.first[:-1], lines.first[1:]))
        return pa.array([list(features[a:b]) for features, a, b in found], pa.list_(pa.list_(pa.float32())))

    truths = F.flatten(F.transform("parts", lambda p: F.array_repeat(p["label"], F.size(F.split(p["text"], "\n")))))
    table = sample.select(truths.alias("truth"), described(F.array_join("parts.text", "\n")).alias("features")).toArrow()
    truth = table["truth"].combine_chunks().flatten().to_numpy()
    if not len(truth) or truth.min() == truth.max():
        return LineModel((10.0 if not len(truth) or truth[0] else -10.0,) + (0.0,) * 24, ((0.0, 0.0), (0.0, 0.0)))
    sizes = np.array([len(rows) for rows in table["features"]])
    flat = table["features"].combine_chunks().flatten().flatten().to_numpy()
    features = flat.reshape(sizes.sum(), -1).astype(np.float64)
    first = np.append(0, np.cumsum(sizes))
    inner = np.ones(len(truth), bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    seen = np.bincount(2 * truth[inner - 1] + truth[inner], minlength=4)
    weights, n = np.zeros(features.shape[1] + 4), len(sizes)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        evidence = np.column_stack([np.zeros(len(truth)), features @ weights[:-4]])
        good, pairs = forward_backward(evidence, weights[-4:].reshape(2, 2), first)
        slope = np.append((good - truth) @ features, pairs.ravel() - seen) / n + penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(tuple(weights[:-4].tolist()), tuple(map(tuple, weights[-4:].reshape(2, 2).tolist())))
