"""Mixing sources to target weights by temperature.

Each source's weight is its share of tokens raised to an exponent from 0 (all
sources alike) to 1 (as they are).  The exponent is found by bisection so that the
mix reaches a target entropy without repeating any source more often than allowed.
The weights are then met by permuting each source in blocks: a source is read whole
as often as its budget allows, and then block by block until the budget is used up.

Only DataFrame functions are used, and texts are never shuffled: what is joined to
them is one small row per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transferwatch.llm.common import read_table, stored

ENTROPY_SHARE = 0.95
MAX_REPEATS = 2.0
BLOCK_DOCS = 1024
SPAN_BLOCKS = 4096
#: Exponents tried in one pass of the bisection, and passes: the exponent is exact to 16 ** -5.
_CUTS, _PASSES = 16, 5


def token_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(epoch: Column) -> Column:
    """A document's place in its source's permutation of an epoch: pseudo-random, the same in every run."""
    return F.xxhash64(epoch, F.col("doc_id"), F.col("text"))


def temperature(sources: DataFrame, entropy_share: float = ENTROPY_SHARE, max_repeats: float = MAX_REPEATS) -> float:
    """The exponent for ``sources`` (``tokens`` each): the largest that reaches the target entropy, or
    the smallest that keeps to ``max_repeats`` where that is larger.

    The entropy of a mix falls, and the repetition of its smallest source falls too, as the
    exponent grows.  The target is a share of the largest possible entropy.  All sums over
    sources are made by Spark; only they reach the driver.
    """
    count, most, least = sources.filter("tokens > 0").agg(F.count("*"), F.max("tokens"), F.min("tokens")).first()
    if count < 2 or most == least:
        return 1.0
    sources = sources.filter("tokens > 0").select(F.log(F.col("tokens") / most).alias("log_size"))
    low, high = 0.0, 1.0  # the largest exponent with enough entropy lies between
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / _CUTS for i in range(1, _CUTS + 1)]
        power = [F.exp(F.lit(x) * F.col("log_size")) for x in tried]
        sums = sources.agg(*(F.sum(p) for p in power), *(F.sum(p * F.col("log_size")) for p in power)).first()
        entropy = [math.log(z) - x * s / z for x, z, s in zip(tried, sums[:_CUTS], sums[_CUTS:])]
        enough = sum(h >= entropy_share * math.log(count) for h in entropy)
        if enough == _CUTS:
            low = high
            break
        low, high = ([low, *tried])[enough], tried[enough]
    for_entropy = low
    low, high = 0.0, 1.0  # the smallest exponent within max_repeats lies between
    while high - low > _CUTS**-_PASSES:
        middle = (low + high) / 2
        low, high = (low, middle) if (most / least) ** (1 - middle) <= max_repeats else (middle, high)
    return max(for_entropy, high if (most / least) > max_repeats else 0.0)


def mixing_plan(docs: DataFrame, entropy_share: float = ENTROPY_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """For each source: ``tokens``, ``documents``, ``weight`` in the mix, ``repeats`` and where its last epoch ends.

    The whole mix is as long as it takes to read the largest source once, so no document is lost.
    In the last, partial epoch a document is read if its block is before ``last_block``, or is
    ``last_block`` and its place at most ``last_place``.
    """
    docs = docs.select("source", "doc_id", "text")
    sizes = stored(docs.groupBy("source").agg(
        F.sum(token_count(F.col("text"))).alias("tokens"), F.count(F.lit(1)).alias("documents")), "source_sizes")
    exponent = temperature(sizes, entropy_share, max_repeats)
    most, total = sizes.agg(F.max("tokens"), F.sum(F.pow("tokens", F.lit(exponent)))).first()
    plan = sizes.select(
        F.col("source").alias("mix_source"), "tokens", "documents",
        (F.pow("tokens", F.lit(exponent)) / F.lit(total or 1.0)).alias("weight"),
        F.when(F.col("tokens") > 0, F.pow(F.lit(float(most or 1)) / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0).alias("repeats"),
        F.ceil(F.col("documents") / BLOCK_DOCS).alias("blocks"),
    ).withColumn("epochs", F.floor(F.col("repeats") + 1e-9).cast("int"))
    plan = stored(plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("repeats") - F.col("epochs")) * F.col("tokens")), "source_plan")

    # Where the budget of the last epoch ends: first the block, then the document in it.
    last = docs.join(plan.filter("rest >= 1"), docs["source"].eqNullSafe(plan["mix_source"])).select(
        "mix_source", "epochs", "blocks", "rest", _place(F.col("epochs")).alias("place"), token_count(docs["text"]).alias("tokens"))
    last = stored(last.select("mix_source", "rest", "place", _block().alias("block"), "tokens"), "last_epoch")
    # Blocks are added up in spans first, so that no window holds all blocks of a large source.
    blocks = last.groupBy("mix_source", "rest", "block").agg(F.sum("tokens").alias("size")).withColumn("span", F.floor(F.col("block") / SPAN_BLOCKS))
    spans = blocks.groupBy("mix_source", "rest", "span").agg(F.sum("size").alias("size")).withColumn("start", F.lit(0).cast("long"))
    span = _budget_end(spans, "span").select(F.col("mix_source").alias("span_source"), F.col("span").alias("last_span"), F.col("before").alias("start"))
    blocks = blocks.join(span, F.col("mix_source").eqNullSafe(F.col("span_source")) & (F.col("span") == F.col("last_span")))
    ends = _budget_end(blocks, "block").select(F.col("mix_source").alias("end_source"), F.col("block").alias("last_block"), "before")
    inside = last.join(ends, F.col("mix_source").eqNullSafe(F.col("end_source")) & (F.col("block") == F.col("last_block")))
    running = Window.partitionBy("end_source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = inside.withColumn("read", F.col("before") + F.coalesce(F.sum("tokens").over(running), F.lit(0))).filter(
        "read < rest").groupBy("end_source", "last_block").agg(F.max("place").alias("last_place"))
    return stored(plan.join(cuts, plan["mix_source"].eqNullSafe(cuts["end_source"]), "left").drop("end_source", "rest"), "mixing_plan")


def _budget_end(sizes: DataFrame, order: str) -> DataFrame:
    """The row of each source in which its budget ``rest`` ends, and the tokens ``before`` it, counted from ``start``."""
    earlier = Window.partitionBy("mix_source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    return sizes.withColumn("before", before).filter("before < rest and rest <= before + size")


def _block() -> Column:
    return F.pmod(F.xxhash64("place"), F.col("blocks"))


def mix_sources(docs: DataFrame, entropy_share: float = ENTROPY_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``, any others) as often as the mix wants each of them.

    Adds ``mix_epoch`` (from 0) and ``mix_position`` from 0 to 1 (columns of these names are
    replaced): sorted by the position, every stretch of the mix has the target weights.  Every
    document is read at least once.  A null source is a source of its own; documents without words
    belong to every whole epoch.  An empty table gives no rows.
    """
    plan = mixing_plan(docs, entropy_share, max_repeats).select("mix_source", "repeats", "blocks", "epochs", "last_block", "last_place")
    names = [c for c in docs.columns if c not in ("mix_epoch", "mix_position")]
    row = F.struct(*(docs[c] for c in names)).alias("row")
    slim = docs.select(row, "doc_id", "text", "source")
    dealt = slim.join(plan, slim["source"].eqNullSafe(plan["mix_source"])).select(
        "row", "doc_id", "text", "repeats", "blocks", "epochs", "last_block", "last_place",
        F.explode(F.expr("sequence(0, if(last_block is null, epochs - 1, epochs))")).alias("mix_epoch"),
    ).withColumn("place", _place(F.col("mix_epoch"))).withColumn("block", _block())
    read = dealt.filter("mix_epoch < epochs or block < last_block or block = last_block and place <= last_place")
    position = (F.col("mix_epoch") + (F.col("block") + F.pmod("place", F.lit(1 << 20)) / (1 << 20)) / F.col("blocks")) / F.greatest("repeats", F.col("mix_epoch") + 1)
    return read.select("row.*", "mix_epoch", position.alias("mix_position"))


def training_order(mixed: DataFrame) -> DataFrame:
    """``mixed`` (see `mix_sources`) with ``stream_index``, its place in the order of ``mix_position``, gapless from 0.

    A trainer or packer that takes stretches of the index meets the target weights in each of them.
    Rows are sorted in ranges of the position, and a range starts where those before it end, so no task
    holds more than a range.  Rows of equal position follow in any order; however many they are, they
    are spread over ranges.  A column named ``stream_index`` is replaced; an empty table gives no rows.
    """
    rows = stored(mixed.drop("stream_index"), "mixed")  # sorting reads them twice, first for the ranges' bounds
    rows = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), F.col("mix_position").alias("at"), F.xxhash64(F.monotonically_increasing_id()).alias("tie"))
    ranges = rows.repartitionByRange("at", "tie").sortWithinPartitions("at", "tie").select(
        "row", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    ranges = stored(ranges, "training_order")  # the ids above belong to the tasks that wrote them
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size")).select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return ranges.join(starts, "range").select("row.*", (F.col("start") + F.col("place")).alias("stream_index"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table, one row for each time that a document is read."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("text")


def training_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table with each row's place in the training stream."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return training_order(mixed.select("doc_id", "source", "mix_epoch", "mix_position", token_count(F.col("text")).alias("tokens")))
