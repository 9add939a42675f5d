"""The 30 model features of a period's transfers against history frozen at the period start.

Every row of the period sees the same aggregates and never an earlier row of
its own period: profiles are aggregated over the history, then attached with
many-to-one left joins, so the row count never changes.  Missing profiles become
zeros; z-scores and ratios are computed after that fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferwatch.functions.columns import amount_ratio, calendar_columns, z_score
from transferwatch.operators.joins import join_profile
from transferwatch.operators.profiles import (
    pair_counts,
    recipient_profile,
    sender_profile,
    transaction_profile,
)
from transferwatch.schema import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    RECIPIENT_PROFILE_COLUMNS,
    SENDER_PROFILE_COLUMNS,
    TRANSACTION_PROFILE_COLUMNS,
)


class LeakageError(ValueError):
    """History reaches into the period it is meant to describe."""


def check_no_leakage(period: DataFrame, p2p_history: DataFrame, trans_history: DataFrame) -> None:
    """Raise when either history's latest time is not strictly before the period's earliest.

    One job computing the three extremes; an empty history passes.  Run as an
    action before featurizing, so the guard cannot be optimized away.
    """
    extremes = (
        period.agg(F.min("EventTime").alias("t")).withColumn("what", F.lit("period"))
        .unionByName(p2p_history.agg(F.max("EventTime").alias("t")).withColumn("what", F.lit("transfer")))
        .unionByName(trans_history.agg(F.max("EventTime").alias("t")).withColumn("what", F.lit("payment")))
    )
    found = {r["what"]: r["t"] for r in extremes.collect()}
    start = found.get("period")
    if start is None:
        return
    for name in ("transfer", "payment"):
        latest = found.get(name)
        if latest is not None and latest >= start:
            raise LeakageError(
                f"{name} history ends at {latest}, not strictly before the period start {start}"
            )


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace missing profile values (no history) with 0, keeping counts as long."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("long" if c in COUNT_COLUMNS else "double")) for c in columns}
    )


def attach_sender_profile(period: DataFrame, sender: DataFrame) -> DataFrame:
    out = zero_fill(join_profile(period, sender, ["UserID"]), SENDER_PROFILE_COLUMNS)
    return out.withColumns(
        {
            "sender_p2p_z_score": z_score(
                F.col("Amount"), F.col("sender_p2p_count"), F.col("sender_p2p_mean"), F.col("sender_p2p_std")
            ),
            "sender_p2p_amount_ratio": amount_ratio(
                F.col("Amount"), F.col("sender_p2p_count"), F.col("sender_p2p_mean")
            ),
        }
    )


def attach_recipient_profile(period: DataFrame, recipient: DataFrame) -> DataFrame:
    out = zero_fill(join_profile(period, recipient, ["RecipientID"]), RECIPIENT_PROFILE_COLUMNS)
    return out.withColumns(
        {
            "recipient_p2p_z_score": z_score(
                F.col("Amount"),
                F.col("recipient_p2p_count"),
                F.col("recipient_p2p_mean"),
                F.col("recipient_p2p_std"),
            ),
            "recipient_p2p_amount_ratio": amount_ratio(
                F.col("Amount"), F.col("recipient_p2p_count"), F.col("recipient_p2p_mean")
            ),
        }
    )


def attach_transaction_profile(period: DataFrame, payer: DataFrame) -> DataFrame:
    """Payment history of the transfer's sender (never its recipient)."""
    return zero_fill(join_profile(period, payer, ["UserID"]), TRANSACTION_PROFILE_COLUMNS)


def attach_pair_counts(period: DataFrame, pairs: DataFrame) -> DataFrame:
    """Earlier transfers of the same directed pair; reversed pairs do not count."""
    return zero_fill(period.join(pairs, ["UserID", "RecipientID"], "left"), ["pairs_p2p_count"])


def attach_calendar(period: DataFrame) -> DataFrame:
    return period.withColumns(calendar_columns("EventTime"))


def build_features(
    period: DataFrame,
    p2p_history: DataFrame,
    trans_history: DataFrame,
    keep: list[str] | None = None,
    check: bool = True,
) -> DataFrame:
    """Attach the 30 features to each row of ``period``.

    ``keep`` lists the period's columns to carry in front of the features
    (identity and label columns); other columns are dropped, never used as
    features.  Each join shuffles what the rows have got so far, so the smallest
    profile comes first; the two ``UserID`` joins run back to back and share one
    shuffle of the period rows.
    """
    if check:
        check_no_leakage(period, p2p_history, trans_history)
    keep = keep or []
    base_cols = list(dict.fromkeys(keep + ["EventTime", "UserID", "RecipientID", "Amount", "Currency"]))
    rows = period.select(*base_cols)
    rows = attach_pair_counts(rows, pair_counts(p2p_history))
    rows = attach_recipient_profile(rows, recipient_profile(p2p_history))
    rows = attach_sender_profile(rows, sender_profile(p2p_history))
    rows = attach_transaction_profile(rows, transaction_profile(trans_history))
    rows = attach_calendar(rows)
    return rows.select(*keep, *[c for c in FEATURE_COLUMNS if c not in keep])
