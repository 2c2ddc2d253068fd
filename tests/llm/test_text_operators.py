"""Text operators on small made-up documents, against plain versions of their rules."""

import datetime as dt
import hashlib
import os
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowmart.llm import exact_duplicates, language_scores, line_labels, mixing, near_duplicates, packing, quality_rules
from flowmart.llm import quality_scores, revisits, secrets, toxicity
from flowmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, digest string"


def documents(spark, texts, sources=None):
    """Documents with columns whose names operators use themselves."""
    sources = sources or [None] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), 0.0, True, "x") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def prose():
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("aeioulnrst"), 5)) for _ in range(4000)]
    return [" ".join(random.choice(words, 80)) for _ in range(60)]


def test_packing_places_every_token_once(spark, prose):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b\n", " ".join(prose), *prose]
    pieces = packing.token_pieces(documents(spark, texts), file, 256).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = packing.WordEncoder(open(file).read()).tokenizer
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert (own["length"].iloc[1:] == 256).all() and own["length"].max() <= 256
    placed = packing.packed_documents(documents(spark, texts), file, 256).toPandas().sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 256 and len(placed) == len(pieces)


def test_words_are_joined_as_the_tokenizer_reads_whole_texts():
    """Blocks of texts are encoded by their different words, each once, however often it occurs."""
    encoder = packing.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read())
    texts = ["", " ", "a", " a", "a ", "a  b", "a\n b", "a \nb c", "x y  z", "é è, ok. Ünï", "<|endoftext|> b", "a\u3000 b", "a.b, c;;"]
    expected = [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array(texts)[3:9]).to_pylist() == expected[3:9]


def test_exact_duplicates_and_spill_files(spark, prose):
    texts = [None, "", " \n", "a b", "a b ", "ab", prose[0], prose[0].replace(" ", "\n"), *prose]
    found = exact_duplicates.duplicate_groups(documents(spark, texts)).toPandas().set_index("doc_id")
    assert found.loc[[0, 1, 2], "keep_id"].tolist() == [2, 2, 2] and found.loc[[3, 4, 5], "keep_id"].tolist() == [4, 4, 4]
    assert found.loc[[6, 7, 8], "group_size"].tolist() == [3, 3, 3]
    docs = documents(spark, texts)
    left = exact_duplicates.without_duplicates(docs.union(docs))
    assert left.columns == docs.columns and left.count() == found["kept"].sum()
    assert exact_duplicates.without_duplicates(docs.limit(0)).count() == 0

    contents = [str(i % 500).encode() for i in range(2000)]
    records = [(c, (hashlib.sha256(c).digest(), len(c), i, 1)) for i, c in enumerate(contents)]
    grouped = dict(exact_duplicates.grouped(iter(records), table_bytes=2000))
    assert len(grouped) == 500 and all(record[2] == int(c) and record[3] == 4 for c, record in grouped.items())


def test_similar_documents_against_all_pairs(spark, prose):
    texts = [None, "", "one two", "one two", *prose[:20]]
    for k in range(1, 12):
        texts.append(" ".join(["changed"] * k + prose[0].split()[k:]))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] | sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    counts = np.bincount(np.array(linked).ravel(), minlength=len(texts))
    for size in (1000, 3):
        found = near_duplicates.similarity_classes(documents(spark, texts), block_sets=size).toPandas().set_index("doc_id").sort_index()
        assert found["n_links"].tolist() == counts.tolist()
        assert all(found["class_id"][a] == found["class_id"][b] for a, b in linked)
    docs = documents(spark, texts)
    assert near_duplicates.without_near_duplicates(docs).count() == found["class_id"].nunique()


@pytest.mark.parametrize("edges", [
    [],
    [(7, 7), (3, 2), (2, 3), (3, 2)],
    [(i, i + 1) for i in range(40)],
    [(i * 37 % 101, i * 53 % 97) for i in range(45)],
])
def test_connected_components_against_repeated_merging(spark, edges):
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    found = connected_components(spark.createDataFrame([*edges, (None, 1), (1, None)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((node, min(group)) for node, group in groups.items())


def test_mixing_reaches_its_targets(spark, prose):
    texts, sources = [*prose, None, ""], [["a", "b", None][i % 3] for i in range(60)] + ["a", "z"]
    mix = mixing.mixture(documents(spark, texts, sources)).toPandas()
    taken = (mix["size"] * mix["copies"]).groupby(mix["source"].fillna("~")).sum()
    target = mix.groupby(mix["source"].fillna("~"))["target"].first()
    assert abs(target.sum() - 1.5 * mix["size"].sum()) < 1e-6 and (target <= 3200 + 1e-6).all()
    assert ((taken - target).abs() <= 80).all() and mix["copies"].max() <= 2
    docs = documents(spark, texts, sources)
    assert mixing.mixed(docs).count() == mix["copies"].sum() and mixing.mixed(docs.limit(0)).count() == 0


def test_mixing_draws_repeated_rows_one_by_one(spark, prose):
    docs = documents(spark, prose, ["a"] * 60)
    docs = docs.union(docs.where("doc_id = 7").crossJoin(spark.range(40)).drop("id")).union(documents(spark, prose[:30], ["b"] * 30))
    mix = mixing.mixture(docs).toPandas()
    taken = (mix["size"] * mix["copies"]).groupby(mix["source"]).sum()
    assert ((taken - mix.groupby("source")["target"].first()).abs() <= 80).all()
    assert abs(mixing.mixed(docs).count() - mix["copies"].sum()) < 25


def test_mixing_prefers_longer_texts(spark, prose):
    texts = [text if i % 2 else text[:60] for i, text in enumerate(prose * 20)]
    mix = mixing.mixture(documents(spark, texts, [["a", "b", "c"][i % 3] for i in range(len(texts))]), share=0.4).toPandas()
    often = mix.groupby(mix["size"] > 40)["copies"].mean()
    assert often[True] > 2 * often[False] > 0


def test_toxicity_without_useful_labels(spark, prose):
    docs = documents(spark, [p + (" grumbleface" if i % 4 == 0 else "") for i, p in enumerate(prose * 5)])
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int")
    scores = lambda model, table: [row[0] for row in table.select(model.score(F.col("text"))).collect()]
    for useless in ([], [(i, 0) for i in range(300)], [(i + 1000, 1) for i in range(300)]):
        assert max(scores(toxicity.fit(docs, labels(useless)), docs)) < 0.01
    found = scores(toxicity.fit(docs, labels([(i, 1) for i in range(0, 300, 4)]), assumed_share=0.25), docs)
    assert np.mean([(score >= 0.5) == (i % 4 == 0) for i, score in enumerate(found)]) > 0.95
    assert scores(toxicity.fit(docs, labels([(1, 1), (2, 1)])), docs)
    assert scores(toxicity.fit(docs.limit(0), labels([(1, 1), (2, 0)])), docs.limit(0)) == []


def test_classifiers_tell_held_out_documents(spark, prose):
    # Invented insults and shouting stand for toxic and bad text.
    texts = [p + (" grumbleface" if i % 4 == 0 else "") for i, p in enumerate(prose * 5)]
    texts = [t.upper() + "!!" if i % 3 == 0 else t for i, t in enumerate(texts)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    model, lines = toxicity.fit(docs, labels), line_labels.fit(docs, labels)
    scored = docs.select("doc_id", model.score(F.col("text")).alias("toxic"), quality_scores.quality(F.col("text"), lines).alias("good"))
    scored = scored.toPandas().set_index("doc_id").sort_index()
    truth = np.arange(300)
    assert ((scored["toxic"][:300] >= 0.5) == (truth % 4 == 0)).mean() > 0.95
    assert ((scored["good"][:300] >= 0.3) == (truth % 3 > 0)).mean() > 0.95
    assert scored.notna().all().all()
    assert toxicity.fit(docs, labels.limit(0)).bias < 0


def test_viterbi_and_marginals_against_all_labellings():
    random = np.random.default_rng(1)
    ties, evidence = random.normal(size=(2, 2)), random.normal(size=(4, 2))
    paths = [[p >> k & 1 for k in range(4)] for p in range(16)]
    weight = np.array([sum(evidence[k, p[k]] for k in range(4)) + sum(ties[a, b] for a, b in zip(p, p[1:])) for p in paths])
    share = np.exp(weight) / np.exp(weight).sum()
    marginals, _ = line_labels.forward_backward(evidence, ties, np.array([0, 4]))
    assert np.allclose(marginals, share @ np.array(paths))
    model = line_labels.LineModel((1.0,), tuple(map(tuple, ties)))
    one = line_labels.Lines(np.array([0, 4]), (evidence[:, 1:] - evidence[:, :1]).astype(np.float32), np.ones(4), {})
    assert model.labels(one).tolist() == paths[int(weight.argmax())]


def test_quality_counts(spark):
    text = "a b c\na b c\n\nx # y\nx # y"
    model = line_labels.LineModel((1.0,) + (0.0,) * 24, ((0.0, 0.0), (0.0, 0.0)))
    rows = quality_rules.checked(documents(spark, [text, None]), model).orderBy("doc_id").collect()
    assert rows[0][1:6] == (12, 12, 2, 2, 12) and rows[0].base_failed and rows[1][1:6] == (0, 0, 0, 0, 0)


def test_content_share_of_mixed_documents(spark, prose):
    # Made-up lines: bad ones end in more exclamation marks, but not so that one line tells.
    random, words = np.random.default_rng(6), " ".join(prose).split()

    def lines(good):
        marks = random.integers(0, 4, 12) if good else random.integers(2, 6, 12)
        return "\n".join(" ".join(random.choice(words, 10)) + "!" * n for n in marks)

    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    model = line_labels.fit(documents(spark, [lines(i % 2) for i in range(400)]), labels, joined=True)
    mixed = documents(spark, [lines(i % 2) + "\n" + lines(1 - i % 2) for i in range(100)])
    share = quality_rules.checked(mixed, model).toPandas()["content_share"]
    assert (share - 0.5).abs().mean() < 0.15


def test_secrets(spark, prose):
    # Invented credentials.
    known = [f"password = {hashlib.sha256(str(i).encode()).hexdigest()[:20]}" for i in range(40)]
    texts = [None, "", 'API_KEY: "abcdef" token=abc', "see Zk3vQ9xT7bLm2RwYp8Hd here", *known, *(re.sub(" ", "", p) for p in prose)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found[0] == found[1] == [] and found[2] == [(0, 0, 16)] and found[3] == [(3, 4, 24)]
    assert all(not found[i] for i in range(44, len(texts)))


def test_language_scores_prefer_the_target(spark, prose):
    docs = documents(spark, [*prose, None, ""])
    scores = language_scores.cross_entropy_difference(docs, docs.where("doc_id < 30")).toPandas().set_index("doc_id").sort_index()["difference"]
    assert scores[:30].max() < scores[30:60].min() and scores[60] == scores[61] == 0


def test_counting_pairs_takes_little_memory():
    """Several chunks are counted at a time in one machine's memory; these texts are made up for the test."""
    texts = pa.array([" ".join(map(str, range(first, first + 1000))) for first in range(0, 200_000, 1000)])
    tracemalloc.start()
    counts = language_scores._counted(texts, 3, 1)
    tracemalloc.reset_peak()
    before = tracemalloc.get_traced_memory()[0]
    sums = language_scores._summed(counts)
    bytes_per_entry = (tracemalloc.get_traced_memory()[1] - before) / (200_000 * 3)
    tracemalloc.stop()
    assert sums["chunk"].to_pylist() == [3] and bytes_per_entry < 64


def test_language_scores_count_every_word_and_pair(spark, prose):
    rare = [" ".join(f"w{i}" for i in range(k, k + 20_000)) for k in range(0, 700_000, 20_000)]
    texts, wanted = [*prose[:20], *rare, "a a b a a", "never seen"], [*prose[10:30], "a b a", None]
    split = [[t.split() for t in part if t] for part in (texts, wanted)]
    single, lead, pair = ([Counter(x for words in part for x in of(words)) for part in split] for of in (
        lambda w: w, lambda w: ["", *w[:-1]], lambda w: zip(["", *w[:-1]], w)))
    total, n_words = [sum(c.values()) for c in single], len(single[0] | single[1])
    scale = total[1] / total[0]

    def loss(words, k):
        own = [Counter(x) if k == 0 else Counter() for x in (words, ["", *words[:-1]], zip(["", *words[:-1]], words))]
        by, size, losses = (scale, total[0] - len(words), []) if k == 0 else (1, total[1], [])
        for u, w in zip(["", *words[:-1]], words):
            p = ((single[k][w] - own[0][w]) * by + 0.5) / (size * by + 0.5 * n_words)
            losses.append(-np.log(((pair[k][u, w] - own[2][u, w]) * by + 50 * p) / ((lead[k][u] - own[1][u]) * by + 50)))
        return np.mean(losses)

    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = language_scores.cross_entropy_difference(documents(spark, texts), target).toPandas().set_index("doc_id").sort_index()
    assert found["n_words"].tolist() == [len(words) for words in split[0]]
    assert np.allclose(found["general_loss"], [loss(words, 0) for words in split[0]], rtol=1e-9)
    assert np.allclose(found["target_loss"], [loss(words, 1) for words in split[0]], rtol=1e-9)


def test_revisits_take_the_latest_earlier_response(spark):
    day, tag = dt.datetime(2024, 1, 1), lambda t: [("ETag", t), ("X-Kept", "1")]
    rows = [  # invented archive records
        (1, "http://www.a.org/x/?b=1&a=2#top", day, "response", tag('"1"'), "p1"),
        (2, "https://A.org/x?a=2&b=1", day + dt.timedelta(days=3), "response", tag('W/"2"'), "p2"),
        (3, "http://a.org/x?a=2&b=1&utm_id=5", day + dt.timedelta(days=9), "revisit", [("etag", '"2"')], None),
        (4, "http://a.org/x?a=2&b=1", day + dt.timedelta(days=2), "revisit", tag('"9"'), None),
        (5, "http://a.org/x?a=2&b=1", day, "revisit", None, None),
        (6, None, None, "revisit", None, None),
        (7, None, day, "response", tag('"7"'), "p7"),
        (8, None, day + dt.timedelta(hours=1), "revisit", tag('"7"'), None),
        (9, None, day + dt.timedelta(days=1), "revisit", tag('"7"'), None),
    ]
    schema = "record_id long, url string, fetched timestamp, kind string, headers array<struct<name: string, value: string>>, payload_digest string"
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        3: ("resolved", 2), 4: ("changed", 1), **{i: ("no response", None) for i in (5, 6, 8, 9)},
    }
    assert sorted(map(tuple, found[3].headers)) == [("X-Kept", "1"), ("etag", '"2"')] and found[3].payload_digest == "p2"
