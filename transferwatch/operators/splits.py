"""Time-ordered split of the transfer log into warm-up, model-train, validation and test.

Boundaries are row positions in time order, but membership is by time: every
row tied with a boundary instant goes to the later split.  Both logs are cut
at the transfer log's instants, so the payment log shares its periods.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferwatch.functions.columns import ntz_literal
from transferwatch.operators.order_stats import time_order_statistics, time_range
from transferwatch.schema import TRAIN_FRACTION, WARMUP_FRACTION


@dataclass(frozen=True)
class SplitBoundaries:
    """Instants that split the transfer log, with the row counts that fixed them."""

    n: int
    validation_start: _dt.datetime
    test_start: _dt.datetime
    n_train: int
    history_end: _dt.datetime | None


BOUNDARIES_SCHEMA = T.StructType(
    [
        T.StructField("n", T.LongType(), False),
        T.StructField("validation_start", T.TimestampNTZType(), True),
        T.StructField("test_start", T.TimestampNTZType(), True),
        T.StructField("n_train", T.LongType(), False),
        T.StructField("history_end", T.TimestampNTZType(), True),
    ]
)


def split_boundaries(
    p2p: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    warmup_fraction: float = WARMUP_FRACTION,
) -> SplitBoundaries:
    """Exact split instants of the transfer log.

    With ``n`` rows in time order, ``validation_start`` is the time at position
    ``floor(n * train_fraction)`` and ``test_start`` at
    ``floor(n * (train_fraction + (1 - train_fraction) / 2))``, both products in
    double precision.  ``n_train`` counts rows strictly before
    ``validation_start`` (fewer than the position under ties) and ``history_end``
    is the time at position ``floor(n_train * warmup_fraction)`` among them.
    Repeated rows count.  An empty log is an error.
    """
    rng = time_range(p2p, "EventTime")
    if rng.rows == 0:
        raise ValueError("the transfer log is empty; it cannot be split")
    n = rng.rows
    k_val = int(n * train_fraction)
    k_test = int(n * (train_fraction + (1 - train_fraction) / 2))
    seen: dict = {}
    val, test = time_order_statistics(p2p, "EventTime", [k_val, k_test], known_range=rng, histograms=seen)
    n_train = val.rank
    history_end = None
    if n_train > 0:
        # Rows before validation_start are the first n_train rows of the log,
        # so the warm-up cut is an order statistic of the whole log.
        (warm,) = time_order_statistics(
            p2p, "EventTime", [int(n_train * warmup_fraction)], known_range=rng, histograms=seen
        )
        history_end = warm.value
    return SplitBoundaries(n, val.value, test.value, n_train, history_end)


def boundaries_frame(spark: SparkSession, b: SplitBoundaries) -> DataFrame:
    """The boundaries as a one-row DataFrame."""
    return spark.createDataFrame(
        [(b.n, b.validation_start, b.test_start, b.n_train, b.history_end)], BOUNDARIES_SCHEMA
    )


def before(df: DataFrame, instant: _dt.datetime, time_col: str = "EventTime") -> DataFrame:
    """Rows strictly earlier than ``instant`` (the history of a period starting then)."""
    return df.filter(F.col(time_col) < ntz_literal(instant))


def between(
    df: DataFrame, start: _dt.datetime | None, end: _dt.datetime | None, time_col: str = "EventTime"
) -> DataFrame:
    """Rows with ``start <= time < end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= ntz_literal(start))
    if end is not None:
        cond = cond & (F.col(time_col) < ntz_literal(end))
    return df.filter(cond)


def split_label(b: SplitBoundaries, time_col: str = "EventTime"):
    """'train', 'validation' or 'test' by the boundaries; ties go to the later split."""
    t = F.col(time_col)
    return (
        F.when(t < ntz_literal(b.validation_start), F.lit("train"))
        .when(t < ntz_literal(b.test_start), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def label_splits(df: DataFrame, b: SplitBoundaries, time_col: str = "EventTime") -> DataFrame:
    """Every row with its split, repeats kept; works for either log."""
    return df.withColumn("split", split_label(b, time_col))


def warmup_roles(p2p: DataFrame, b: SplitBoundaries) -> DataFrame:
    """Training rows as 'warmup' (history only) or 'model_train' (featurized and fitted)."""
    role = (
        F.when(F.col("EventTime") < ntz_literal(b.history_end), F.lit("warmup")).otherwise(F.lit("model_train"))
        if b.history_end is not None
        else F.lit("model_train")
    )
    return before(p2p, b.validation_start).withColumn("role", role)


PERIODS = ["warmup", "model_train", "validation", "test"]


def period_label(b: SplitBoundaries, time_col: str = "EventTime"):
    """The four periods: warm-up, model-train, validation and test."""
    t = F.col(time_col)
    expr = F.when(t < ntz_literal(b.validation_start), F.lit("model_train"))
    if b.history_end is not None:
        expr = F.when(t < ntz_literal(b.history_end), F.lit("warmup")).when(
            t < ntz_literal(b.validation_start), F.lit("model_train")
        )
    return expr.when(t < ntz_literal(b.test_start), F.lit("validation")).otherwise(F.lit("test"))


def period_cutoff(b: SplitBoundaries, period: str) -> _dt.datetime | None:
    """The instant a period's history ends; warm-up has none."""
    return {
        "warmup": None,
        "model_train": b.history_end,
        "validation": b.validation_start,
        "test": b.test_start,
    }[period]


def period_counts(p2p: DataFrame, b: SplitBoundaries, by: list[str]) -> DataFrame:
    """Rows, fraud and rows of unseen senders and recipients per period and ``by``.

    A sender is unseen in a period when its first transfer as a sender is not earlier than the
    period's cutoff; likewise for recipients.  Rows are counted per account and period before an
    account's first transfer is looked up, so a hot account is a few rows.
    """
    cutoff = F.lit(None).cast("timestamp_ntz")
    for period in PERIODS[1:]:
        c = period_cutoff(b, period)
        if c is not None:
            cutoff = F.when(F.col("period") == period, ntz_literal(c)).otherwise(cutoff)
    rows = p2p.withColumn("period", period_label(b))
    groups = ["period", *by]

    def unseen(account: str, name: str) -> DataFrame:
        counted = rows.groupBy(account, *groups).agg(F.count(F.lit(1)).alias("n"), F.min("EventTime").alias("t"))
        first = F.min("t").over(Window.partitionBy(account))
        late = counted.withColumn("first", first).withColumn("n", F.when(F.col("first") >= cutoff, F.col("n")).otherwise(0))
        return late.groupBy(*groups).agg(F.sum("n").cast("long").alias(name))

    out = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("p2p_rows"), F.sum((F.col("IsFraud") == 1).cast("long")).alias("fraud_rows")
    )
    # Currency and period are never null, so these few rows join by equality.
    return out.join(unseen("UserID", "unseen_senders"), groups).join(unseen("RecipientID", "unseen_recipients"), groups)


def split_summary_by_currency(p2p: DataFrame, b: SplitBoundaries) -> DataFrame:
    """`split_summary`'s transfer counts for each currency as stored; a sender known from another currency is not unseen."""
    early = F.col("period") == "warmup"
    counts = period_counts(p2p, b, ["Currency"])
    return counts.select(
        "period", "Currency", "p2p_rows", "fraud_rows",
        *(F.when(~early, F.col(c)).alias(c) for c in ("unseen_senders", "unseen_recipients")),
    )


def split_summary(spark: SparkSession, p2p: DataFrame, trans: DataFrame, b: SplitBoundaries) -> DataFrame:
    """Rows, fraud and payments per period, the size of each period's history and its cold starts."""
    p2p_stats = period_counts(p2p, b, [])
    trans_stats = (
        trans.select("EventTime")
        .withColumn("period", period_label(b))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("trans_rows"))
    )
    periods = spark.createDataFrame([(p, i) for i, p in enumerate(PERIODS)], "period string, ordinal int")
    table = (
        periods.join(p2p_stats, "period", "left")
        .join(trans_stats, "period", "left")
        .select(
            "period",
            "ordinal",
            F.coalesce("p2p_rows", F.lit(0)).cast("long").alias("p2p_rows"),
            F.coalesce("fraud_rows", F.lit(0)).cast("long").alias("fraud_rows"),
            F.coalesce("trans_rows", F.lit(0)).cast("long").alias("trans_rows"),
            F.coalesce("unseen_senders", F.lit(0)).cast("long").alias("unseen_senders"),
            F.coalesce("unseen_recipients", F.lit(0)).cast("long").alias("unseen_recipients"),
        )
    )
    # History of a period is every earlier period; the table has four rows.
    earlier = Window.orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    is_warmup = F.col("period") == "warmup"
    return table.select(
        "period",
        "p2p_rows",
        "fraud_rows",
        "trans_rows",
        F.when(is_warmup, None).otherwise(F.coalesce(F.sum("p2p_rows").over(earlier), F.lit(0))).cast("long").alias("history_p2p_rows"),
        F.when(is_warmup, None).otherwise(F.coalesce(F.sum("trans_rows").over(earlier), F.lit(0))).cast("long").alias("history_trans_rows"),
        F.when(is_warmup, None).otherwise(F.col("unseen_senders")).cast("long").alias("unseen_senders"),
        F.when(is_warmup, None).otherwise(F.col("unseen_recipients")).cast("long").alias("unseen_recipients"),
    )
