"""Connected components of a graph given as an edge table."""

from pyspark.sql import DataFrame, functions as F

from flowmart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) with the smallest node it is connected to.

    Every round applies two contractions: all neighbours larger than a node move to
    the node's smallest neighbour, then every node and its smaller neighbours do.
    Edge counts never grow, and rounds grow with the logarithm of the longest
    path; they end as soon as every node points at one that points nowhere.  Edges
    with a null end are left out; an edge from a node to itself yields that node as
    its own component.

    Returns (node, component), one row per node.
    """
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    known = known.select(F.greatest("a", "b").alias("most"), F.least("a", "b").alias("least"))
    links = stored(_links(known, "most", "least"), "links")
    while not _settled(links):
        links = stored(_contracted(links), "links")
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _links(rows: DataFrame, *ends) -> DataFrame:
    """Distinct links of ``rows`` from each of ``ends`` to the column ``least``."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(end).alias("a"), F.col("least").alias("b")) for end in ends)))).distinct()


def _contracted(links: DataFrame) -> DataFrame:
    both = links.union(links.where("a > b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = _links(both.where("b >= a").join(least, "a"), "b")
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    return _links(large.join(least, "a"), "a", "b")


def _settled(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or one that has a smaller neighbour itself."""
    ends = links.where("a > b").select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")),
    )))
    counts = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return counts.where("below + above > 1 AND below > 0").isEmpty()
