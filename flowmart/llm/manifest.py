"""A Merkle tree over a table's rows: one digest for the whole table, and a proof for every row.

Each row's content is hashed into a leaf.  The leaves of a partition (a language, say), in
order, are hashed in runs of eight, the digests again in runs of eight, and so on up to the
partition's subroot; the subroots are joined into the root in the same way.  Whoever knows the
root can check a single row with the digests that stand beside its own on the way up.

At every level the digests of a run are spread by their place into eight columns.  The columns
joined are hashed to the next level's digest; without a digest's own column they are its siblings.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowmart.llm.storage import stored

RUN = 8
SLOTS = [f"slot{k}" for k in range(RUN)]
PROOF = "array<struct<before: string, after: string>>"


def content_digest(*values: Column) -> Column:
    """SHA-256 of several values in lowercase hex.

    Each value is written as its length in bytes, a colon and its text, or as ``-`` if null, so
    that different values never give the same content.
    """
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof; another root means another content."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's run to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def with_proofs(rows: DataFrame, leaf: str, partition: str, order: list[str]) -> DataFrame:
    """``rows`` with the subroot of their partition, the root and a proof.

    ``leaf`` names the column of leaf digests; leaves are put in ``order``, equal ones by digest.
    Partitions are put in order of their name in UTF-8, null first.  No partition is ever sorted or
    numbered in one task, however large.  Repeated rows are leaves of their own, an
    empty table has no root, and columns may have any name.

    Returns (row, subroot, root, proof): ``row`` holds the given columns, and ``proof`` the
    siblings before and after the row's digest in each run up to the root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    item = F.struct(*(F.col(f"`{name}`") for name in rows.columns))
    leaves = stored(rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), item.alias("item")), "leaves")
    levels, subroots = _raised(_placed(leaves, [*(f"item.{name}" for name in order), "digest"]))

    subroots = subroots.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("name")).alias("item"))
    top_levels, top = _raised(_placed(subroots, ["item.name"]))
    root = top.first()

    start = top.select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    known = _lowered(top_levels, start).select(F.col("item.name").alias("tree"), F.col("digest").alias("subroot"), "proof")
    root = F.lit(root["digest"] if root else None).cast("string")
    return _lowered(levels, stored(known, "subroots")).select(F.col("item").alias("row"), "subroot", root.alias("root"), "proof")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place in their tree, from 0, and the tree's number of nodes.

    The nodes are sorted over all tasks; each task counts its own, and the counts of the tasks before it
    give the place of its first.
    """
    parts = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    parts = stored(parts.withColumn("id", F.monotonically_increasing_id()), "ordered_nodes")
    part = F.shiftright("id", 33)
    counts = parts.groupBy("tree", part.alias("part")).agg(F.min("id").alias("first"), F.count("*").alias("own"))
    earlier = Window.partitionBy("tree").orderBy("part")
    counts = counts.select(
        "tree", "part", (F.sum("own").over(earlier) - F.col("own") - F.col("first")).alias("shift"),
        F.sum("own").over(Window.partitionBy("tree")).alias("n"),
    )
    placed = parts.withColumn("part", part).join(stored(counts, "node_counts"), ["tree", "part"])
    return placed.select("tree", (F.col("id") + F.col("shift")).alias("place"), "n", "digest", "item")


def _raised(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and the one digest left of each tree.

    A tree that is down to one node keeps it unchanged while others go on.
    """
    levels: list[DataFrame] = []
    largest = 2
    while largest > 1:
        slot = F.col("place") % RUN
        slots = [F.any_value(F.when(slot == k, F.struct("digest", "item")), True).alias(name) for k, name in enumerate(SLOTS)]
        runs = stored(nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("place"), "n").agg(*slots), "runs")
        levels.append(runs)
        joined = F.sha2(F.concat_ws("", *(F.col(name)["digest"] for name in SLOTS)), 256)
        digest = F.when(F.col("n") == 1, F.col(SLOTS[0])["digest"]).otherwise(joined)
        nodes = runs.select("tree", "place", F.ceil(F.col("n") / RUN).alias("n"), digest.alias("digest"), F.lit(None).alias("item"))
        largest = nodes.agg(F.max("n")).first()[0] or 0
    return levels, nodes.select("tree", "digest")


def _with_siblings(slot: Column, digests: list[Column], n: Column, proof: Column) -> Column:
    """The proof of the digest in ``slot`` of a run, from that of the run's own digest."""
    before = F.concat_ws("", *(F.when(slot > k, digest) for k, digest in enumerate(digests)))
    after = F.concat_ws("", *(F.when(slot < k, digest) for k, digest in enumerate(digests)))
    own = F.array(F.struct(before.alias("before"), after.alias("after")))
    return F.when(n > 1, F.concat(own, proof)).otherwise(proof)


def _lowered(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes (digest, item) with their proofs, from (tree, subroot, proof) of each tree's last node."""
    digests = [F.col(name)["digest"] for name in SLOTS]
    runs = levels[-1].join(tops, "tree")
    for lower in reversed(levels[:-1]):
        parents = runs.select(
            "tree", F.col("place").alias("parent"), F.col("n").alias("parents"), F.array(*digests).alias("digests"), "subroot", "proof"
        )
        around = [F.col("digests")[k] for k in range(RUN)]
        proof = _with_siblings(F.col("place") % RUN, around, F.col("parents"), F.col("proof"))
        runs = lower.withColumn("parent", F.floor(F.col("place") / RUN)).join(parents, ["tree", "parent"])
        runs = runs.select(*lower.columns, "subroot", proof.alias("proof"))
    nodes = F.array(*(
        F.struct(F.col(name).alias("node"), _with_siblings(F.lit(k), digests, F.col("n"), F.col("proof")).alias("proof"))
        for k, name in enumerate(SLOTS)
    ))
    return runs.select("subroot", F.inline(nodes)).where("node IS NOT NULL").select("node.digest", "node.item", "subroot", "proof")
