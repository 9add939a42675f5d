"""How far the features of new rows have moved from those a model was trained on.

Numbers are compared by the largest difference between two cumulative shares,
categories by half the sum of the differences between their shares.  The reference
rows are divided at a few hundred of their own quantiles.  A quantile is a part of
its own, so repeated values cost no accuracy; only what lies between two quantiles
isn't told apart.  All that is shuffled are counts per group, feature and part.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferwatch.operators.joins import join_profile

#: Quantiles that divide the reference rows: a distance is wrong by less than about 1 / QUANTILES.
QUANTILES = 400
#: Rank accuracy of the quantiles.
ACCURACY = 10_000


def _parts(rows: DataFrame, splits: dict[str, list[float]], group: list[str]) -> DataFrame:
    """Rows per group, feature and part."""
    names = list(splits)
    cut = Bucketizer(
        inputCols=names, outputCols=[f"_part_{c}" for c in names], splitsArray=[splits[c] for c in names], handleInvalid="keep"
    ).transform(rows.select(*group, *(F.col(c).cast("double").alias(c) for c in names)))
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(f"_part_{c}").cast("int").alias("part")) for c in names))
    return cut.select(*group, F.inline(pairs)).groupBy(*group, "feature", "part").agg(F.count(F.lit(1)).alias("n"))


def number_distances(rows: DataFrame, reference: DataFrame, group: str, features: list[str]) -> DataFrame:
    """``group``, ``feature`` and ``distance``: the largest difference between both cumulative shares."""
    steps = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = reference.agg(*(F.percentile_approx(F.col(c).cast("double"), steps, ACCURACY).alias(c) for c in features)).first()
    splits = {}
    for c in features:
        edges = {e for q in found[c] or [0.0] if math.isfinite(q) for e in (q, math.nextafter(q, math.inf))}
        splits[c] = [-math.inf, *sorted(edges), math.inf]
    total = reference.count()

    # The reference's cumulative share after every part, and before it.
    every = F.array(*(F.struct(F.lit(c).alias("feature"), F.lit(len(s)).alias("parts")) for c, s in splits.items()))
    every = reference.sparkSession.range(1).select(F.inline(every)).select("feature", F.explode(F.expr("sequence(0, parts)")).alias("part"))
    upto = Window.partitionBy("feature").orderBy("part")
    shares = every.join(_parts(reference, splits, []), ["feature", "part"], "left").select(
        "feature", "part", (F.sum(F.coalesce("n", F.lit(0))).over(upto) / max(1, total)).alias("after")
    ).withColumn("before", F.lag("after", 1, 0.0).over(upto))

    # Between the parts that hold rows of a group only the reference's share moves, so its ends are all that count.
    upto = Window.partitionBy(group, "feature").orderBy("part")
    whole = Window.partitionBy(group, "feature")
    counts = _parts(rows, splits, [group]).select(
        group, "feature", "part", "n", F.sum("n").over(upto).alias("n_after"), F.sum("n").over(whole).alias("n_all")
    )
    gaps = counts.join(shares, ["feature", "part"]).select(group, "feature", F.greatest(
        F.abs(F.col("n_after") / F.col("n_all") - F.col("after")),
        F.abs((F.col("n_after") - F.col("n")) / F.col("n_all") - F.col("before")),
    ).alias("gap"))
    return gaps.groupBy(group, "feature").agg(F.max("gap").alias("distance"))


def category_distances(rows: DataFrame, reference: DataFrame, group: str, features: list[str]) -> DataFrame:
    """``group``, ``feature`` and ``distance``: half the sum over all values of the difference between both shares."""

    def shares(df: DataFrame, by: list[str], out: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features))
        counts = df.select(*by, F.inline(pairs)).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"))
        all_rows = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_all"))
        counts = counts.join(all_rows, by) if by else counts.withColumn("n_all", F.lit(df.count()))
        return counts.select(*by, "feature", "value", (F.col("n") / F.col("n_all")).alias(out))

    both = join_profile(shares(rows, [group], "own"), shares(reference, [], "theirs"), ["feature", "value"])
    theirs = F.coalesce("theirs", F.lit(0.0))
    # Values that the group lacks add the rest of the reference's share.
    distance = (F.sum(F.abs(F.col("own") - theirs)) + 1 - F.sum(theirs)) / 2
    return both.groupBy(group, "feature").agg(F.least(F.lit(1.0), F.greatest(F.lit(0.0), distance)).alias("distance"))


def feature_drift(rows: DataFrame, reference: DataFrame, group: str, numbers: list[str], categories: list[str]) -> DataFrame:
    """Distance of each group's features from ``reference``, from 0 (alike) to 1 (nothing in common).

    Both tables are read several times and should be stored.  Without reference rows there is nothing to compare with.
    """
    if reference.isEmpty():
        raise ValueError("drift needs reference rows")
    return number_distances(rows, reference, group, numbers).unionByName(category_distances(rows, reference, group, categories))
