"""Manifests, fingerprints and token alignments of small made-up documents, against plain versions of their rules."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowmart.llm import manifest, simhash, token_alignment
from flowmart.llm.packing import BYTE_SYMBOLS

# Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, digest string, tree string, fingerprint long, link long"


def documents(spark, texts, langs=("en",)):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", "y", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings before and after it, from its own run upwards."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = nodes[place // 8 * 8 :][:8]
            paths[i].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
            places[i] = place // 8
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("n, langs", [(1, ("en",)), (1, (None,)), (9, ("en",)), (150, ("en", None, "", "é", "en", "en")), (70, "abcdefghi")])
def test_manifest_proves_every_row(spark, n, langs):
    table = documents(spark, [None, "", *map(str, range(n))][-n:], langs)
    table = table.union(table.where("doc_id = 3")).withColumn("leaf", manifest.content_digest(F.col("doc_id"), F.col("text")))
    proven = manifest.with_proofs(table, "leaf", "lang", ["doc_id"])
    assert proven.schema["row"].dataType == table.schema

    trees = defaultdict(list)
    for row in sorted(table.collect(), key=lambda row: row.doc_id):
        text = "-" if row.text is None else f"{len(row.text.encode())}:{row.text}"
        assert row.leaf == digest(f"{len(str(row.doc_id))}:{row.doc_id}", text)
        trees[row.lang].append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    lower = [plain_tree([row.leaf for row in trees[name]]) for name in names]
    root, upper = plain_tree([subroot for subroot, _ in lower])
    expected = [
        (row.doc_id, row.leaf, subroot, root, path + top)
        for name, (subroot, paths), top in zip(names, lower, upper)
        for row, path in zip(trees[name], paths)
    ]
    found = [(r.row.doc_id, r.row.leaf, r.subroot, r.root, list(map(tuple, r.proof))) for r in proven.collect()]
    assert sorted(found) == sorted(expected)

    checked = proven.select("root", manifest.root_from(F.col("row.leaf"), F.col("proof")), manifest.root_from(F.sha2("row.leaf", 256), F.col("proof")))
    assert all(right == root and changed != root for root, right, changed in checked.collect())


def test_manifest_of_no_rows(spark):
    none = documents(spark, ["a"]).limit(0).withColumn("leaf", F.lit("x"))
    assert manifest.with_proofs(none, "leaf", "lang", ["doc_id"]).count() == 0


def test_fingerprints_follow_their_definition(spark):
    texts = [None, "", " \n", "One", "ONE  two", "é É x", "a b c", "A\tb\nc d", "a b c a b c a b c", "a b c" + " " * 90, "word " * 40]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    table = documents(spark, texts)
    found = {r.doc_id: r.f % (1 << 64) for r in table.select("doc_id", simhash.fingerprint("text").alias("f")).collect()}
    assert found == {i: plain(text) for i, text in enumerate(texts)}


def test_long_texts_are_read_in_parts(monkeypatch):
    text = b" ".join(b"%d" % (i * i) for i in range(60)) + b" " * 30
    whole = simhash._bit_counts(text.split())
    for size in (1, 5, 29, 1000):
        monkeypatch.setattr(simhash, "PART_BYTES", size)
        assert (sum(map(simhash._bit_counts, simhash._word_runs(text))) == whole).all()
        assert [simhash._bit_counts(words)[0] for words in simhash._word_runs(b"a   b          ")] == [1]


@pytest.mark.parametrize("crowded", [64, 2])
def test_close_fingerprints_connect_as_all_pairs_do(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    random = np.random.default_rng(8)
    values = {0, (1 << 64) - 1, 1 << 63, 3}
    for seed in random.integers(0, 1 << 63, 12).tolist():
        for _ in range(12):
            values.add(seed)
            for bit in random.integers(0, 64, random.integers(1, 4)).tolist():
                seed ^= 1 << bit
    values = [v - (1 << 64) if v >> 63 else v for v in values]

    def groups(links):
        group = {v: v for v in values}
        for _ in values:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(row) for row in simhash.close_fingerprints(table).collect()]
    assert set(found) <= set(close) and groups(found) == groups(close) and len(set(groups(close).values())) > 5


def test_near_duplicate_groups_keep_every_row(spark):
    texts = [None, "", "a b c", "A b  c", "something else entirely here", "a b c"]
    table = documents(spark, texts)
    found = simhash.near_duplicate_groups(table.union(table.where("doc_id = 5")))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(0, 0), (1, 0), (2, 2), (3, 2), (4, 4), (5, 2), (5, 2)]
    assert simhash.near_duplicate_groups(table.limit(0)).count() == 0


def plain_alignment(text, tokenizer, pieces):
    """Ids of both tokenizers cut wherever tokens of both end at one byte; None if they change the text."""
    of_symbol = {chr(symbol): byte for byte, symbol in BYTE_SYMBOLS.items()}
    first = tokenizer.encode(" " + text, add_special_tokens=False).ids
    second = pieces.encode(text)
    spelled = [
        [bytes(of_symbol.get(c, ord(c) & 255) for c in tokenizer.id_to_token(i)) for i in first],
        [bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in second],
    ]
    if any(b"".join(tokens) != (" " + text).encode() for tokens in spelled):
        return None
    ends = [np.cumsum([len(token) for token in tokens]).tolist() for tokens in spelled]
    cuts = [(0, 0), *((ends[0].index(e) + 1, ends[1].index(e) + 1) for e in ends[0] if e in ends[1])]
    return [(first[a:c], second[b:d]) for (a, b), (c, d) in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("part_characters, shared_links", [(1 << 20, 1_000_000), (40, 5)])
def test_alignment_matches_whole_texts(spark, monkeypatch, part_characters, shared_links):
    monkeypatch.setattr(token_alignment, "PART_CHARACTERS", part_characters)
    monkeypatch.setattr(token_alignment, "SHARED_LINKS", shared_links)
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    # Made-up texts: special tokens as plain text, odd white space, long runs, a character that a tokenizer reads as a space.
    texts = [
        None, "", " ", "a  b \n c\n\nd  ", "<|endoftext|> <s> <0x0A>", "=" * 900 + " aaa", "a▁b", "日本語 テスト 🎉🎉 é é",
        "The quick brown fox, the lazy dog; don't\nstop. " * 9, "The lazy dog", "the lazy dog " * 3, "\tx\r\ny \x1c z",
    ]
    table = documents(spark, texts)
    rows = token_alignment.score_links(table.union(table.where("doc_id = 9")), *files).collect()

    tokenizer, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    aligned = [plain_alignment(text, tokenizer, pieces) if text else None for text in [*texts, texts[9]]]
    assert aligned[6] is None
    links = [Counter((i, j) for a, b in groups or [] for i in a for j in b) for groups in aligned]
    held = Counter(link for own in links for link in own)
    highest = Counter()
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    expected = [
        (
            doc_id, sum(len(a) for a, _ in groups or []), sum(len(b) for _, b in groups or []), len(groups or []), own.total(),
            sum(n for link, n in own.items() if held[link] == highest[link[0]]), sum(n * held[link] for link, n in own.items()),
            digest(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)) if groups else "",
        )
        for doc_id, groups, own in zip([*range(len(texts)), 9], aligned, links)
    ]
    found = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows]
    assert sorted(found) == sorted(expected)
    assert token_alignment.score_links(table.limit(0), *files).count() == 0
