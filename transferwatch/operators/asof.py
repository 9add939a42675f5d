"""Profiles frozen at many cutoffs at once, for scoring many delivery batches in one job.

Each batch is featurized against history strictly before its own earliest
transfer.  Re-aggregating the whole history once per batch would cost
batches x history.  Instead the history is cut into segments at the sorted
distinct cutoffs (segment ``j`` holds rows with ``cutoff_j <= t < cutoff_j+1``)
and aggregated once per (key, segment).  A batch whose cutoff has rank ``J``
needs exactly segments ``0 .. J-1``, so its profile is a running total over a
key's segments, read off with a window holding at most (segments + batches)
rows per key - however hot the key.

Moments merge exactly: counts and sums add; the sample variance is rebuilt from
per-segment central moments around a per-key pivot (the mean of the key's
first segment, which lies inside every prefix's value range), so there is no
large cancellation; a prefix whose minimum equals its maximum has spread 0
exactly.  Distinct counts become additive by counting each (key, value) pair at
the segment of its first occurrence.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferwatch.functions.columns import epoch_micros, ntz_literal

# Cutoff instants are shipped to the executors as split points, so many at a time.
GROUP_CUTOFFS = 50_000
# Up to so many cutoffs have columns of their own in one aggregation.
FEW_CUTOFFS = 4

_EPOCH = _dt.datetime(1970, 1, 1)


def cutoff_micros(cutoff: _dt.datetime) -> float:
    """Microseconds since the epoch as an exact double (below 2**53)."""
    return float((cutoff - _EPOCH) // _dt.timedelta(microseconds=1))


def with_segment(df: DataFrame, cutoffs: list[_dt.datetime], time_col: str = "EventTime", out: str = "_seg") -> DataFrame:
    """Add the number of cutoffs at or before each row's time (its segment index)."""
    if 0 < len(cutoffs) <= FEW_CUTOFFS:
        return df.withColumn(out, reduce(Column.__add__, ((F.col(time_col) >= ntz_literal(c)).cast("int") for c in cutoffs)))
    splits = [float("-inf"), *[cutoff_micros(c) for c in cutoffs], float("inf")]
    staged = df.withColumn("_us", epoch_micros(time_col).cast("double"))
    seg = Bucketizer(splits=splits, inputCol="_us", outputCol=out).transform(staged)
    return seg.withColumn(out, F.col(out).cast("int")).drop("_us")


def moment_states(history: DataFrame, keys: list[str], value: str | None, sums: dict[str, Column] | None = None) -> DataFrame:
    """Per key: n, extra sums and, with ``value``, its sum, central second moment, min, max and mean.

    These states merge: those of several sets of rows give the profile of all of them.
    """
    extra = [expr.alias(f"x_{name}") for name, expr in (sums or {}).items()]
    if value is None:
        return history.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *extra)
    v = F.col(value)
    return history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("s"),
        (F.coalesce(F.var_pop(v), F.lit(0.0)) * F.count(F.lit(1))).alias("m2"),
        F.min(v).alias("mn"),
        F.max(v).alias("mx"),
        F.avg(v).alias("mean"),
        *extra,
    )


def _first_seen_states(history: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per (key, segment): how many values of ``value`` the key meets for the first time there."""
    first = history.groupBy(*keys, value).agg(F.min("_seg").alias("_seg"))
    return first.groupBy(*keys, "_seg").agg(F.count(F.lit(1)).alias(f"d_{name}"))


def asof_profile(
    history: DataFrame,
    requests: DataFrame,
    keys: list[str],
    value: str | None,
    distinct: dict[str, str] | None = None,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Profile of each requested (key, ``_rank``) over history segments ``< _rank``.

    ``history`` carries ``_seg``; ``requests`` carries the key columns and
    ``_rank``.  Returns what ``profile_at`` does, with ``d_<name>`` distinct counts.
    """
    parts = [moment_states(history, [*keys, "_seg"], value, sums)]
    parts += [_first_seen_states(history, keys, column, name) for name, column in (distinct or {}).items()]
    return profile_at(parts, requests, keys, value is not None, list(distinct or {}), list(sums or {}))


def seen_before(history: DataFrame, keys: list[str], ranks: int) -> DataFrame:
    """Per key: ``n1`` to ``n<ranks>``, its rows in segments before each rank.

    Rows without a key are left out here already: no join needs a filter of its own then, and all share one shuffle.
    """
    keyed = history.filter(reduce(Column.__and__, (F.col(k).isNotNull() for k in keys)))
    return keyed.groupBy(*keys).agg(*(F.count_if(F.col("_seg") < r).alias(f"n{r}") for r in range(1, ranks + 1)))


def profiles_at_each(
    history: DataFrame, key: str, value: str, ranks: int, distinct: dict[str, DataFrame], sums: dict[str, Column] | None = None
) -> DataFrame:
    """Profiles of every key at each rank up to ``ranks``, with the columns of ``asof_profile``.

    For a few ranks only: each has columns of its own in one aggregation, so that neither segments nor requests
    are shuffled.  ``distinct`` holds what ``seen_before`` finds for each key and counterpart, ``sums`` columns to add up.
    """
    every, v = range(1, ranks + 1), F.col(value)

    def before(r: int, c: Column) -> Column:
        return F.when(F.col("_seg") < r, c)

    out = history.groupBy(key).agg(*(
        column.alias(f"{name}{r}")
        for r in every
        for name, column in {
            "n": F.count(before(r, F.lit(1))),
            "part": F.sum(F.when(F.col("_seg") == r - 1, v)),
            "std": F.coalesce(F.stddev_samp(before(r, v)), F.lit(0.0)),
            **{f"x_{name}": F.sum(before(r, c)) for name, c in (sums or {}).items()},
        }.items()
    ))
    for name, pairs in distinct.items():
        out = out.join(pairs.groupBy(key).agg(*(F.count_if(F.col(f"n{r}") > 0).alias(f"d_{name}{r}") for r in every)), key, "left")
    for r in every:  # added up segment by segment, as asof_profile does, so that both give the same last digits
        out = out.withColumn(f"sum{r}", reduce(Column.__add__, (F.coalesce(f"part{i}", F.lit(0.0)) for i in range(1, r + 1))))
    names = ["n", "sum", "std", *(f"d_{name}" for name in distinct), *(f"x_{name}" for name in sums or {})]
    at = F.array(*(F.struct(F.lit(r).alias("_rank"), *(F.col(f"{name}{r}").alias(name) for name in names)) for r in every))
    return out.select(key, F.inline(at)).filter("n > 0")


def profile_at(
    states: list[DataFrame], requests: DataFrame, keys: list[str], moments: bool, distinct: list[str], sums: list[str]
) -> DataFrame:
    """Merge the states of segments ``< _rank`` for each requested (key, ``_rank``).

    ``states`` are tables with the keys, ``_seg`` and any of the columns of
    ``moment_states`` and of ``d_<name>``, additive distinct counts.  A key may have any number
    of rows in a segment.  Returns keys, ``_rank``, ``n`` and - with ``moments`` -
    ``sum``, ``mean``, ``std`` (sample, 0 for one row), plus ``d_<name>`` and
    ``x_<name>``.  Keys without earlier history are left out.
    """
    parts = [part.withColumn("_ord", F.col("_seg") * 2) for part in states]
    reqs = requests.select(*keys, "_rank").distinct().withColumn("_ord", (F.col("_rank") - 1) * 2 + 1)
    parts.append(reqs)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)

    by_key = Window.partitionBy(*keys).orderBy("_ord")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg_cols: dict[str, Column] = {"n": F.coalesce(F.sum("n").over(upto), F.lit(0)).cast("long")}
    if moments:
        stacked = stacked.withColumn("_pivot", F.first("mean", ignorenulls=True).over(whole))
        stacked = stacked.withColumn("_q", F.col("n") * (F.col("mean") - F.col("_pivot")) * (F.col("mean") - F.col("_pivot")))
        agg_cols.update(
            {
                "sum": F.sum("s").over(upto),
                "_m2": F.sum("m2").over(upto),
                "_q": F.sum("_q").over(upto),
                "_mn": F.min("mn").over(upto),
                "_mx": F.max("mx").over(upto),
            }
        )
    for name in distinct:
        agg_cols[f"d_{name}"] = F.coalesce(F.sum(f"d_{name}").over(upto), F.lit(0)).cast("long")
    for name in sums:
        agg_cols[f"x_{name}"] = F.sum(f"x_{name}").over(upto)
    rolled = stacked.select(*keys, "_rank", "_pivot" if moments else F.lit(None).alias("_pivot"), *[c.alias(n) for n, c in agg_cols.items()])
    rolled = rolled.filter(F.col("_rank").isNotNull() & (F.col("n") > 0))
    if moments:
        n = F.col("n").cast("double")
        mean = F.col("sum") / n
        m2 = F.col("_m2") + F.col("_q") - n * (mean - F.col("_pivot")) * (mean - F.col("_pivot"))
        std = F.when((F.col("n") > 1) & (F.col("_mn") < F.col("_mx")), F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1))).otherwise(0.0)
        rolled = rolled.withColumns({"mean": mean, "std": std})
    out_cols = [*keys, "_rank", "n"]
    if moments:
        out_cols += ["mean", "sum", "std"]
    out_cols += [f"d_{name}" for name in distinct] + [f"x_{name}" for name in sums]
    return rolled.select(*out_cols)
