"""Exact (or bounded-error) order statistics of a timestamp column without a global sort.

Finding the time at 0-based position ``k`` in time order is a selection
problem.  A global sort or ``row_number`` over the whole log would funnel every
row through one partition, so instead each pass counts rows per bucket of the
current search interval (one distributed ``groupBy``, partial aggregation on
every executor), the driver locates the bucket that holds position ``k`` from
that bounded histogram, and the next pass narrows the interval to it.  Each
bucket also carries its minimum and maximum, so a bucket holding a single
distinct instant - however many rows share it - ends the search.  Filters on the
interval reach the Parquet scan, so later passes read only overlapping row groups.

With ``tolerance > 0`` the search also stops once the bucket holds at most that
many rows and returns the bucket's earliest time, whose rank then lies within
``tolerance`` of the exact answer's rank.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferwatch.functions.columns import epoch_micros, ntz_literal

DEFAULT_BUCKETS = 4096


@dataclass(frozen=True)
class OrderStatistic:
    """The value at a position and the number of rows strictly before that value."""

    position: int
    value: _dt.datetime
    rank: int


@dataclass(frozen=True)
class TimeRange:
    """Row count and extreme instants (in microseconds) of a timestamp column."""

    rows: int
    min_us: int | None
    max_us: int | None


def time_range(df: DataFrame, time_col: str) -> TimeRange:
    """One aggregate pass: number of rows and the earliest and latest instant."""
    us = epoch_micros(time_col)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    return TimeRange(int(row["n"]), row["lo"], row["hi"])


@dataclass
class _Search:
    position: int
    lo: int  # inclusive, microseconds
    hi: int  # exclusive
    before: int  # rows earlier than lo


def time_order_statistics(
    df: DataFrame,
    time_col: str,
    positions: list[int],
    *,
    known_range: TimeRange | None = None,
    tolerance: int = 0,
    buckets: int = DEFAULT_BUCKETS,
    histograms: dict | None = None,
) -> list[OrderStatistic]:
    """Values of ``time_col`` at the given 0-based positions of ascending time order.

    Ties need no tie-break: a position selects a time.  ``rank`` is the number of
    rows strictly earlier than the returned value.  Null times are ignored.
    Passing the same ``histograms`` dict to later calls on the same data reuses
    the histograms already computed (e.g. the first, full-range pass).
    """
    histograms = {} if histograms is None else histograms
    rng = known_range or time_range(df.filter(F.col(time_col).isNotNull()), time_col)
    if rng.rows == 0:
        raise ValueError("cannot take order statistics of an empty log")
    for p in positions:
        if not 0 <= p < rng.rows:
            raise ValueError(f"position {p} outside 0..{rng.rows - 1}")

    base = df.select(epoch_micros(time_col).alias("_us"), F.col(time_col).alias("_t")).filter(
        F.col("_us").isNotNull()
    )
    searches = {i: _Search(p, rng.min_us, rng.max_us + 1, 0) for i, p in enumerate(positions)}
    done: dict[int, OrderStatistic] = {}

    while searches:
        # Searches over the same interval share one histogram.
        probes: dict[tuple[int, int], list[int]] = {}
        for i, s in searches.items():
            probes.setdefault((s.lo, s.hi), []).append(i)
        probe_list = [key for key in probes if key not in histograms]
        width = {pi: max(1, -(-(hi - lo) // buckets)) for pi, (lo, hi) in enumerate(probe_list)}

        if probe_list:
            us = F.col("_us")
            hits = [
                F.when(
                    (us >= F.lit(lo)) & (us < F.lit(hi)),
                    F.struct(F.lit(pi).alias("probe"), F.expr(f"(_us - {lo}) div {width[pi]}").alias("bucket")),
                )
                for pi, (lo, hi) in enumerate(probe_list)
            ]
            in_any = None
            for lo, hi in probe_list:
                cond = (F.col("_t") >= _ntz_from_micros(lo)) & (F.col("_t") < _ntz_from_micros(hi))
                in_any = cond if in_any is None else in_any | cond
            hist = (
                base.filter(in_any)
                .select(F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"), "_us", "_t")
                .groupBy(F.col("h.probe").alias("probe"), F.col("h.bucket").alias("bucket"))
                .agg(
                    F.count(F.lit(1)).alias("cnt"),
                    F.min("_us").alias("min_us"),
                    F.max("_us").alias("max_us"),
                    F.min("_t").alias("min_t"),
                )
                .collect()
            )
            for pi, key in enumerate(probe_list):
                histograms[key] = []
            for r in hist:
                histograms[probe_list[r["probe"]]].append(r)
            for key in probe_list:
                histograms[key].sort(key=lambda r: r["bucket"])

        for key, members in probes.items():
            rows = histograms[key]
            for i in members:
                s = searches[i]
                cum = s.before
                for r in rows:
                    if cum + r["cnt"] > s.position:
                        if r["min_us"] == r["max_us"] or (tolerance and r["cnt"] <= tolerance):
                            done[i] = OrderStatistic(s.position, r["min_t"], cum)
                            del searches[i]
                        else:
                            searches[i] = _Search(s.position, r["min_us"], r["max_us"] + 1, cum)
                        break
                    cum += r["cnt"]
                else:  # pragma: no cover - the histogram always covers the position
                    raise RuntimeError("order statistic search lost its position")
    return [done[i] for i in range(len(positions))]


def _ntz_from_micros(us: int):
    """A folded TIMESTAMP_NTZ literal for a microsecond offset, used for scan pruning."""
    return ntz_literal(_dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=us))
