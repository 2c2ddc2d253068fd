"""Mixes sources to target weights by Pareto order sampling.

A source's target, divided by its size, is the number of copies each of its documents
should have on average.  Whole copies are certain; for the rest, documents are ranked
by their random odds divided by their inclusion odds, and the first ones, up to the
words still wanted, get one copy more.  Short texts have lower inclusion odds, since a
fragment is worth less to repeat than a text that says something.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowmart.llm.storage import stored

WEIGHTS = (5, 2, 1)
BUCKETS = 4096

#: A text of this many words has half the inclusion odds of a very long one.
SHORT_WORDS = 100


def word_count(text: str) -> Column:
    """Runs of characters other than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words wanted of each source: (source, source_size) with a column target.

    ``share`` of all words is dealt out by ``weights``, which repeat over the sources by
    name, null last.  No source gives over ``most`` times its words; what is above goes
    to the others by weight.  Sources reach that limit in the order of size by weight, so
    the level at which the rest share is found from running sums.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.array(*map(F.lit, weights))
    ranked = sizes.withColumn("weight", F.element_at(weight, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levelled = ranked.withColumn("level", left / open_weight).withColumn("place", F.row_number().over(by_limit))
    fits = F.col("level") * F.col("weight") <= most * F.col("source_size")
    level = F.min_by("level", F.when(fits, F.col("place"))).over(everything)
    shared = F.coalesce(level * F.col("weight"), most * F.col("source_size"))
    return levelled.select("source", "source_size", F.least(shared, most * F.col("source_size")).alias("target"))


def copies(sized: DataFrame, targets: DataFrame, seed: int = 11) -> DataFrame:
    """How often each row of ``sized`` (source, size, row_key) goes into the mix.

    Ranks are cut with sums over rank buckets, so only the documents of a source's
    last bucket are put in order.  What its size leaves open is closed by the one
    document left out whose size comes nearest.  Equal row_keys share their draw.

    Returns the rows with source_size, target and copies.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    per_source = stored(
        targets.select("source", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance")), "targets"
    )
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 11) + 0.5) / float(1 << 53)
    inclusion = F.col("chance") / (1 - F.col("chance")) * F.col("size") / (F.col("size") + SHORT_WORDS)
    odds = F.when((F.col("chance") > 0) & (F.col("size") > 0), unit / (1 - unit) / inclusion)
    same = sized["source"].eqNullSafe(per_source["source"])
    ranked = sized.join(per_source, same).drop(per_source["source"]).withColumn("odds", odds)
    ranked = ranked.withColumn("bucket", F.floor(BUCKETS * F.col("odds") / (1 + F.col("odds"))))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")

    drawn = ranked.where("odds IS NOT NULL AND size > 0")
    sums = drawn.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first(wanted).alias("wanted"))
    running = Window.partitionBy("source").orderBy("bucket")
    sums = sums.withColumn("until", F.sum("words").over(running))
    last = sums.where("until > wanted").groupBy("source").agg(
        F.min(F.struct("bucket", (F.col("wanted") - F.col("until") + F.col("words")).alias("room"))).alias("last")
    )
    last = stored(last.select("source", "last.*"), "last_buckets").alias("l")
    edge = drawn.alias("d").join(last, F.col("d.source").eqNullSafe(F.col("l.source")) & (F.col("d.bucket") == F.col("l.bucket")))
    edge = edge.select("d.source", "d.odds", "d.size", "l.room")
    edge = edge.groupBy("source", "odds", "room").agg(F.sum("size").alias("size"))
    edge = edge.withColumn("until", F.sum("size").over(Window.partitionBy("source").orderBy("odds")))
    cut = edge.groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("until") <= F.col("room"), F.col("odds"))), F.lit(-1.0)).alias("up_to"),
        (F.first("room") - F.coalesce(F.max(F.when(F.col("until") <= F.col("room"), F.col("until"))), F.lit(0))).alias("gap"),
    )
    cut = last.select("source", "bucket").join(cut.alias("c"), F.col("l.source").eqNullSafe(F.col("c.source")))
    cut = stored(cut.select("l.source", F.col("l.bucket").alias("cut_bucket"), "up_to", "gap"), "cuts")

    marked = ranked.join(cut, ranked["source"].eqNullSafe(cut["source"]), "left").drop(cut["source"])
    inside = (F.col("bucket") < F.col("cut_bucket")) | ((F.col("bucket") == F.col("cut_bucket")) & (F.col("odds") <= F.col("up_to")))
    chosen = F.when(F.col("odds").isNull(), False).otherwise(F.coalesce(inside, F.lit(True)))
    marked = marked.withColumn("chosen", chosen)
    off = F.abs(F.col("size") - F.col("gap"))
    closing = marked.where(~F.col("chosen") & F.col("odds").isNotNull() & (F.col("size") > 0) & (off < F.col("gap")))
    closing = closing.groupBy("source").agg(F.min(F.struct(off, "row_key")).alias("best"))
    closing = stored(closing.select("source", F.col("best.row_key").alias("closer")), "closing")
    done = marked.join(closing, marked["source"].eqNullSafe(closing["source"]), "left").drop(closing["source"])
    extra = F.col("chosen") | F.coalesce(F.col("row_key") == F.col("closer"), F.lit(False))
    return done.select(*sized.columns, "source_size", "target", (F.col("whole") + extra.cast("long")).cast("int").alias("copies"))


def mixture(documents: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document (doc_id, text, source) goes into the mix, sizes in words.

    A null text has no words and is taken as often as certain copies go.  Repeated rows are
    drawn one by one.

    Returns doc_id, row_key, source, size, source_size, target and copies; the same
    rows always give the same mix.
    """
    sized = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "source", word_count("text").alias("size"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    repeated = stored(sized.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1"), "repeated_rows")
    draw = F.when(F.col("n") > 1, F.xxhash64("row_key", "row")).otherwise(F.col("row_key"))
    drawn = sized.join(repeated, "row_key", "left").select("doc_id", F.col("row_key").alias("given_key"), draw.alias("row_key"), "source", "size")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    mix = copies(drawn, source_targets(sizes, weights, share, most))
    return mix.drop("row_key").withColumnRenamed("given_key", "row_key")


def mixed(documents: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents, each as often as the mix takes it, columns unchanged.

    Repeated rows cannot be told apart, so each takes their average, rounded up or down at random.
    """
    chosen = mixture(documents, weights, share, most).groupBy("row_key").agg(F.avg("copies").alias("copies"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    times = F.floor(F.col("copies") + F.rand(13)).cast("int")
    repeated = rows.join(stored(chosen, "copies"), "row_key").select("row", times.alias("times"))
    return repeated.select(F.explode(F.expr("array_repeat(row, times)")).alias("row")).select("row.*")
