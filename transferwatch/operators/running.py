"""Exact running totals over an ordered column without a single-partition window.

A window ordered over a whole group runs in one task per group.  Instead the
order column is cut into ranges at approximate quantiles (edges only; the
result stays exact), a window runs inside each (group, range) in parallel, and
each range adds the total of all ranges before it.  Range totals form a table
of at most groups x buckets rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferwatch.functions.columns import epoch_micros

DEFAULT_BUCKETS = 256


def range_edges(df: DataFrame, order_col: str, buckets: int = DEFAULT_BUCKETS) -> list[float]:
    """Values of ``order_col`` (a double column) that cut its rows into about equal ranges."""
    probs = [i / buckets for i in range(1, buckets)]
    return sorted({e for e in df.approxQuantile(order_col, probs, 1.0 / (4 * buckets)) if e == e})


def range_buckets(df: DataFrame, order_col: str, buckets: int, out_col: str = "_range", edges: list[float] | None = None) -> DataFrame:
    """Add the index of the range holding ``order_col``: between ``edges``, or else between quantiles."""
    edges = range_edges(df, order_col, buckets) if edges is None else edges
    splits = [float("-inf"), *edges, float("inf")]
    if len(splits) < 3:
        return df.withColumn(out_col, F.lit(0))
    out = Bucketizer(splits=splits, inputCol=order_col, outputCol=out_col, handleInvalid="keep").transform(df)
    return out.withColumn(out_col, F.col(out_col).cast("int"))


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: list[str],
    descending: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
    edges: list[float] | None = None,
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order within each group.

    ``order_col`` must be a double whose values are unique within a group (for
    example after grouping by it); rows come back with ``<prefix><value>``.  ``edges`` of the ranges
    can be given, so that ``df`` isn't computed an extra time to find them.
    """
    bucketed = range_buckets(df, order_col, buckets, edges=edges)
    totals = bucketed.groupBy(*group_cols, "_range").agg(*[F.sum(v).alias(f"_rt_{v}") for v in value_cols])
    rng_order = F.col("_range").desc() if descending else F.col("_range").asc()
    earlier = Window.partitionBy(*group_cols).orderBy(rng_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_range",
        *[F.coalesce(F.sum(f"_rt_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    val_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(val_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = bucketed.join(offsets, [*group_cols, "_range"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(inside)).alias(f"{prefix}{v}") for v in value_cols],
    )


def counts_before(rows: DataFrame, group: str, time_col: str, label: str, edges: list[float], busy: list) -> DataFrame:
    """Rows (``cnt``) and labelled rows (``pos``) at strictly earlier times, for each ``group`` and time in ``rows``.

    Groups are far more than rows in any of them, except for those listed in ``busy``.  Only these are
    cut into ranges of time between ``edges``, so all other rows are shuffled once and need no range totals.
    """
    cut = range_buckets(rows.withColumn("_us", epoch_micros(time_col).cast("double")), "_us", 0, edges=edges)
    cut = cut.select(group, time_col, label, F.when(F.col(group).isin(busy), F.col("_range")).otherwise(-1).alias("_range"))
    sums = [F.count(F.lit(1)).alias("cnt"), F.sum(F.col(label).cast("long")).alias("pos")]

    ranges = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.filter("_range >= 0").groupBy(group, "_range").agg(*sums)
    totals = totals.select(group, "_range", *(F.sum(c).over(ranges).alias(f"_off_{c}") for c in ("cnt", "pos")))

    inside = Window.partitionBy(group, "_range").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    instants = cut.repartition(group, "_range").groupBy(group, "_range", time_col).agg(*sums)
    zero = F.lit(0).cast("long")
    return instants.join(totals, [group, "_range"], "left").select(
        group, time_col, *((F.coalesce(F.sum(c).over(inside), zero) + F.coalesce(f"_off_{c}", zero)).alias(c) for c in ("cnt", "pos"))
    )
