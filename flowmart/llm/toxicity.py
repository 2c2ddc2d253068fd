"""Scores texts for toxicity with a classifier learnt from positive and unlabelled examples.

Confirmed toxic texts are the positives.  All others count as unlabelled: some of them
are toxic too.  The non-negative risk estimator corrects for that with the share of
toxic texts (the class prior), and never lets the estimated risk on the clean part fall
below zero, which would be overfitting.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowmart.llm.samples import held_out, labelled_sample
from flowmart.llm.storage import stored
from flowmart.llm.words import blocks, text_bytes

GRAM = 5
SLOT_BITS = 24
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: Letters and digits in lower case, bytes of other alphabets as they are, all else 0.
_FOLDED = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32


def gram_slots(data: np.ndarray) -> np.ndarray:
    """The slot of the five bytes from each position on, case and punctuation aside."""
    folded = _FOLDED[data].astype(np.uint64)
    n = max(0, len(folded) - GRAM + 1)
    value = folded[:n].copy()
    for k in range(1, GRAM):
        value |= folded[k : k + n] << np.uint64(8 * k)
    return ((value * _SPREAD) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _text_slots(text: Column) -> Column:
    """The distinct slots of each text."""

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array([np.unique(gram_slots(data[a:b])) for a, b in zip(offsets[:-1], offsets[1:])], pa.list_(pa.int32()))

    return slots(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the slots that count, each once a text, and a bias."""

    slots: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """A score from 0 to 1 for each whole text, higher if toxic; null counts as empty."""
        model = self

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(model.scores(texts))

        return scores(text)

    def scores(self, texts: pa.Array) -> np.ndarray:
        number, weights = _lookup(self)
        data, offsets = text_bytes(texts)
        total = np.full(len(texts), self.bias)
        for first, last in blocks(offsets):
            start = offsets[first]
            found = number[gram_slots(data[start : offsets[last]])]
            places = np.flatnonzero(found)
            owner = np.searchsorted(offsets, places + start, side="right") - 1
            inside = places + start + GRAM <= offsets[owner + 1]
            pairs = np.unique(owner[inside] * len(weights) + found[places[inside]])
            np.add.at(total, pairs // len(weights), weights[pairs % len(weights)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


@lru_cache(maxsize=2)
def _lookup(model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    number = np.zeros(1 << SLOT_BITS, np.int16)
    number[list(model.slots)] = np.arange(1, len(model.slots) + 1)
    return number, np.array([0.0, *model.weights])


def fit(
    documents: DataFrame, labels: DataFrame, positives: int = 3000, unlabelled: int = 6000, features: int = 500, purity: float = 0.8,
    assumed_share: float = 0.1,
) -> ToxicityModel:
    """Learns from ``labels`` (doc_id, toxic) outside the held-out fold.

    ``positives`` and ``unlabelled`` bound the texts that are read for fitting; the
    unlabelled ones are a sample of all documents whatever their labels say.  The model
    uses up to ``features`` slots of which, by the class prior, ``purity`` or more of the
    texts that hold them are toxic.

    Only labels of given documents count.  Without any toxic one, as for an empty table, every
    text scores 0.  If all are toxic they do not tell how common toxic texts are, and
    ``assumed_share`` is taken.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    known = documents.select("doc_id").join(known, "doc_id").agg(F.avg("toxic")).first()[0]
    if not known:
        return ToxicityModel((), (), -30.0)
    if known == 1:
        known = assumed_share
    toxic = labelled_sample(documents, labels.where("toxic = 1"), "toxic", positives).select("text", F.lit(1).alias("toxic"))
    order = F.xxhash64(F.lit(5), "doc_id")
    ids = documents.select("doc_id").where(~held_out()).distinct().orderBy(order, "doc_id").limit(unlabelled)
    others = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", F.lit(0).alias("toxic"))
    sample = stored(toxic.union(others).select("toxic", F.monotonically_increasing_id().alias("row"), _text_slots(F.col("text")).alias("slots")), "toxicity")
    n_toxic, n_other = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    seen = sample.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")
    )
    share_t, share_o = F.col("t") / n_toxic, (F.col("o") + 0.5) / (n_other + 1)
    telling = seen.where((F.col("t") >= 3) & (known * share_t > purity * share_o)).select(
        "slot", ((share_t - share_o) / F.sqrt(share_t / n_toxic + share_o / n_other)).alias("z")
    )
    slots = [row.slot for row in telling.where("z > 4").orderBy(F.desc("z"), "slot").limit(features).collect()]
    chosen = sample.select("toxic", F.array_intersect("slots", F.array(*map(F.lit, slots)).cast("array<int>")).alias("slots")).toArrow()
    table = np.zeros((len(chosen), len(slots)), np.float32)
    place = {slot: k for k, slot in enumerate(slots)}
    for row, present in enumerate(chosen["slots"].to_pylist()):
        table[row, [place[slot] for slot in present]] = 1
    toxic_rows = chosen["toxic"].to_numpy() == 1
    weights, bias = non_negative_fit(table[toxic_rows], table[~toxic_rows], known)
    return ToxicityModel(tuple(slots), tuple(weights.tolist()), bias)


def non_negative_fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier with the least non-negative PU risk, by Adam.

    The risk is prior * loss(positive, 1) + max(0, loss(unlabelled, 0) - prior * loss(positive, 0)).
    Where the second part is negative, the step goes the other way for that part alone.
    """
    w = np.zeros(positive.shape[1] + 1, np.float64)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = positive @ w[:-1] + w[-1]
        u = unlabelled @ w[:-1] + w[-1]
        sp, su = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        on_clean = su / len(su), -prior * sp / len(sp)
        if clean_risk >= 0:
            du, dp = on_clean[0], on_clean[1] + prior * (sp - 1) / len(sp)
        else:
            du, dp = -on_clean[0], -on_clean[1]
        slope = np.append(du @ unlabelled + dp @ positive, du.sum() + dp.sum())
        slope[:-1] += penalty * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])
