"""What each quality filter removes, in every order in which the filters could run.

Filters that are applied one after another share their removals: a document that fails two of them is
charged to the one that runs first.  The subsets of filters that have already run form a lattice.  An
edge adds one filter to a subset, and what it removes depends on that subset alone, not on the order
that led there.  All n! orders are therefore read from n 2^(n-1) edges, and an edge's removals count
in the Shapley value once for every order that passes it: the ways to reach its start times the ways
to go on from its end.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.llm.common import WHITE_SPACE, read_table, split_join, stored

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For every subset (as bits): in how many orders it can be reached, and in how many left for the full set."""
    full = 2**filters - 1
    reach, leave = [0] * (full + 1), [0] * (full + 1)
    reach[0] = leave[full] = 1
    for subset in range(1, full + 1):
        reach[subset] = sum(reach[subset ^ 1 << f] for f in range(filters) if subset >> f & 1)
    for subset in range(full - 1, -1, -1):
        leave[subset] = sum(leave[subset | 1 << f] for f in range(filters) if not subset >> f & 1)
    return reach, leave


def _edges(spark: SparkSession, filters: int) -> DataFrame:
    """For every set of failed filters (``fails``) and every edge: the outcome of such documents there."""
    reach, leave = path_counts(filters)
    rows = []
    for fails in range(2**filters):
        for before in range(2**filters):
            for f in (f for f in range(filters) if not before >> f & 1):
                after, failed, gone = before | 1 << f, bool(fails >> f & 1), bool(fails & before)
                rows.append((fails, before, f, reach[before] * leave[after], not fails & after, failed and not gone, failed and gone, fails == 1 << f))
    return spark.createDataFrame(rows, "fails int, before int, filter int, paths long, is_kept boolean, is_removed boolean, is_redundant boolean, is_unique boolean")


def audit_filters(judged: DataFrame, names: str) -> DataFrame:
    """Effects of the filters ``names`` (a letter each) in all their orders, for every ``part``.

    ``judged`` has a row for each document: ``part``, ``fails`` (bit i: it fails the filter ``names[i]``), ``good``
    and ``toxic`` (booleans).  Returns a row for each part, order and step; see ``COUNTS``.  ``shapley`` sums what the
    step's filter removes over all orders.  The lattice has n 2^(2n-1) rows, so up to about eight filters are practical.
    """
    spark = judged.sparkSession
    seen = judged.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def total(what: str, when: str) -> Column:
        return F.sum(F.when(F.col(when), F.col(what)).otherwise(0))

    effects = seen.join(_edges(spark, len(names)), "fails").groupBy("part", "before", "filter").agg(
        total("n", "is_kept").alias("kept"), total("n", "is_removed").alias("removed"), total("n", "is_redundant").alias("redundant"),
        total("n", "is_unique").alias("unique_fails"), total("good", "is_removed").alias("good_lost"),
        total("toxic", "is_removed").alias("toxic_lost"), (F.first("paths") * total("n", "is_removed")).alias("weighted"),
    )
    effects = stored(effects, "filter_effects")  # a few rows for each part, read twice
    values = effects.groupBy("part", "filter").agg(F.sum("weighted").cast("long").alias("shapley"))
    steps = [
        ("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), f)
        for order in permutations(range(len(names))) for step, f in enumerate(order)
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return effects.join(values, ["part", "filter"]).join(steps, ["before", "filter"]).select(
        "part", "filter_order", "step", *(F.col(c).cast("long").alias(c) for c in COUNTS), "shapley"
    )


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five quality filters each document fails (bits of ``fails``), its ``part``, and whether it is good or toxic.

    A: under 200 words.  B: under half of its words are distinct.  C: over 2 % capitals A to Z.  D: holds one of
    ``#$%&*|``.  E: another document with a smaller id has the same text.  Null text counts as empty, a null source as
    the empty part.  Repeated rows count each, and aren't copies of each other; a row without an id is a copy of none.
    Of repeated labels, one that says good or toxic is enough.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("body", WHITE_SPACE), lambda w: w != "")
    capitals = F.length("body") - F.length(F.regexp_replace("body", "[A-Z]", ""))
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("body"))
    read = read.select("doc_id", "part", "body", words.alias("words"))
    fails = [
        F.size("words") < 200,
        F.size(F.array_distinct("words")) * 100 < F.size("words") * 50,
        capitals * 100 > F.length("body") * 2,
        F.col("body").rlike(r"[#$%&*|]"),
    ]
    bits = sum((F.when(fault, 1 << i).otherwise(0) for i, fault in enumerate(fails)), F.lit(0))
    rows = stored(read.select("doc_id", "part", F.unhex(F.sha2("body", 256)).alias("digest"), bits.alias("bits")), "filter_faults")

    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rows = split_join(rows, first, "digest", "left")
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return rows.join(known, "doc_id", "left").select(
        "part", (F.col("bits") + F.when(copy, 1 << len(fails)).otherwise(0)).alias("fails"),
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")),
    )


def audit_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five quality filters on all ``documents``, in all 120 orders, for every source."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return audit_filters(judge_documents(docs, labels), "ABCDE")
