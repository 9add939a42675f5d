"""The 30 features for many delivery batches, each against history before its own earliest transfer.

A batch with earliest parsed time ``b`` sees every row of both logs with
``EventTime < b``, frozen for the whole batch, so one back-dated row moves the
cutoff of its batch.  All batches are featurized in one plan by
``operators.asof``: history is aggregated once per (key, segment between
cutoffs), never once per batch.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferwatch.functions.columns import amount_ratio, calendar_columns, ntz_literal, z_score
from transferwatch.operators.asof import FEW_CUTOFFS, GROUP_CUTOFFS, asof_profile, profiles_at_each, seen_before, with_segment
from transferwatch.operators.features import zero_fill
from transferwatch.operators.joins import join_profile
from transferwatch.schema import (
    FEATURE_COLUMNS,
    RECIPIENT_PROFILE_COLUMNS,
    SENDER_PROFILE_COLUMNS,
    TRANSACTION_PROFILE_COLUMNS,
)


def successes() -> Column:
    """Successful payments among rows of the payment log."""
    return F.sum(F.col("TransactionSuccessful").cast("long"))


def cutoff_groups(batches: DataFrame, size: int = GROUP_CUTOFFS) -> Iterator[tuple[DataFrame, list[_dt.datetime]]]:
    """Batches (with ``cutoff``) in groups of at most ``size`` distinct cutoffs, each with these sorted.

    There is always at least one group, with no cutoffs when there are no batches.
    """
    rest = batches
    while True:
        group = [r[0] for r in rest.select("cutoff").distinct().orderBy("cutoff").limit(size).collect()]
        if len(group) < size:
            yield rest, group
            return
        last = ntz_literal(group[-1])
        yield rest.filter(F.col("cutoff") <= last), group
        rest = rest.filter(F.col("cutoff") > last)


def history_counts(
    p2p: DataFrame, trans: DataFrame, batches: DataFrame, cutoffs: list[_dt.datetime]
) -> DataFrame:
    """Per batch (with ``cutoff``): rows of each log strictly before the cutoff.

    Rows are counted once per segment between cutoffs and summed over earlier
    segments, so the cost is one pass over each log whatever the batch count.
    """
    if not cutoffs:
        return batches.withColumns({"p2p_history_rows": F.lit(0).cast("long"), "trans_history_rows": F.lit(0).cast("long")})
    last = cutoffs[-1]
    ranked = with_segment(batches, cutoffs, "cutoff", "_rank")
    out = ranked
    ranks = ranked.select("_rank").distinct()
    for name, log in (("p2p_history_rows", p2p), ("trans_history_rows", trans)):
        per_seg = with_segment(log.filter(F.col("EventTime") < ntz_literal(last)), cutoffs).groupBy("_seg").agg(
            F.count(F.lit(1)).alias("_rows")
        )
        # Segment j precedes every batch of rank > j.  Segments and ranks are at most
        # batches + 1 rows each, so one running sum over both is small.
        stacked = per_seg.select((F.col("_seg") * 2).alias("_ord"), "_rows", F.lit(None).cast("int").alias("_rank")).unionByName(
            ranks.select(((F.col("_rank") - 1) * 2 + 1).alias("_ord"), F.lit(0).cast("long").alias("_rows"), "_rank")
        )
        upto = Window.orderBy("_ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = (
            stacked.withColumn(name, F.sum("_rows").over(upto).cast("long"))
            .filter(F.col("_rank").isNotNull())
            .select("_rank", name)
        )
        out = out.join(counts, "_rank", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return out.drop("_rank")


def batch_features(
    rows: DataFrame,
    p2p: DataFrame,
    trans: DataFrame,
    cutoffs: list[_dt.datetime],
    keep: list[str],
) -> DataFrame:
    """Attach the 30 features to batch rows carrying ``cutoff`` (their batch's earliest time).

    ``keep`` lists row columns to carry in front of the features.  History rows
    at or after the last cutoff are never read (the filter reaches the scan).
    """
    last = cutoffs[-1]
    rows = with_segment(rows, cutoffs, "cutoff", "_rank")
    hp = with_segment(p2p.filter(F.col("EventTime") < ntz_literal(last)), cutoffs)
    ht = with_segment(trans.filter(F.col("EventTime") < ntz_literal(last)), cutoffs)

    if len(cutoffs) <= FEW_CUTOFFS:
        ranks = len(cutoffs)
        pairs = seen_before(hp, ["UserID", "RecipientID"], ranks)  # read three times, shuffled once
        sender = profiles_at_each(hp, "UserID", "Amount", ranks, {"r": pairs})
        recipient = profiles_at_each(hp, "RecipientID", "Amount", ranks, {"s": pairs})
        bought = {name: seen_before(ht, ["UserID", column], ranks) for name, column in (("m", "MerchantID"), ("c", "Country"))}
        payer = profiles_at_each(ht, "UserID", "Amount", ranks, bought, {"ok": F.col("TransactionSuccessful").cast("long")})
        earlier = F.coalesce(*(F.when(F.col("_rank") == r, F.col(f"n{r}")) for r in range(1, ranks + 1)))
        rows = rows.join(pairs, ["UserID", "RecipientID"], "left").withColumn("pairs_p2p_count", earlier)
        return attach_profiles(rows.drop(*(f"n{r}" for r in range(1, ranks + 1))), sender, recipient, payer, None, keep)

    sender = asof_profile(hp, rows.select("UserID", "_rank"), ["UserID"], "Amount", {"r": "RecipientID"})
    recipient = asof_profile(hp, rows.select("RecipientID", "_rank"), ["RecipientID"], "Amount", {"s": "UserID"})
    payer = asof_profile(
        ht, rows.select("UserID", "_rank"), ["UserID"], "Amount", {"m": "MerchantID", "c": "Country"}, {"ok": successes()}
    )
    pairs = asof_profile(hp, rows.select("UserID", "RecipientID", "_rank"), ["UserID", "RecipientID"], None)
    return attach_profiles(rows, sender, recipient, payer, pairs, keep)


def attach_profiles(
    rows: DataFrame, sender: DataFrame, recipient: DataFrame, payer: DataFrame, pairs: DataFrame | None, keep: list[str]
) -> DataFrame:
    """The 30 features of rows that carry ``_rank``, from profiles as of each rank (see ``asof.profile_at``).

    Without ``pairs`` the rows have their ``pairs_p2p_count`` already.
    """

    def named(profile: DataFrame, keys: list[str], names: dict[str, Column | str]) -> DataFrame:
        return profile.select(*keys, "_rank", *((F.col(c) if isinstance(c, str) else c).alias(name) for name, c in names.items()))

    # Means follow from counts and sums once all is joined, so they aren't shuffled.
    def sums_only(columns: list[str], found: list[Column | str]) -> dict[str, Column | str]:
        return dict(zip([c for c in columns if not c.endswith("_mean")], ["n", "sum", "std", *found]))

    sender = named(sender, ["UserID"], sums_only(SENDER_PROFILE_COLUMNS, ["d_r"]))
    recipient = named(recipient, ["RecipientID"], sums_only(RECIPIENT_PROFILE_COLUMNS, ["d_s"]))
    success = F.col("x_ok") / F.col("n")
    payer = named(payer, ["UserID"], sums_only(TRANSACTION_PROFILE_COLUMNS, ["d_m", success, "d_c"]))

    # Each join shuffles what the rows have got so far, so the widest profile comes last.  A sender may
    # have either of its profiles or both; joined first, they cost the rows one shuffle.
    out = rows
    if pairs is not None:
        out = join_profile(out, named(pairs, ["UserID", "RecipientID"], {"pairs_p2p_count": "n"}), ["UserID", "RecipientID", "_rank"])
    out = join_profile(out, recipient, ["RecipientID", "_rank"])
    out = join_profile(out, sender.join(payer, ["UserID", "_rank"], "full"), ["UserID", "_rank"])
    out = out.withColumns({f"{p}_mean": F.col(f"{p}_sum") / F.col(f"{p}_count") for p in ("sender_p2p", "recipient_p2p", "sender_trans")})
    out = zero_fill(
        out, SENDER_PROFILE_COLUMNS + RECIPIENT_PROFILE_COLUMNS + TRANSACTION_PROFILE_COLUMNS + ["pairs_p2p_count"]
    )
    amount = F.col("Amount")
    out = out.withColumns(
        {
            "sender_p2p_z_score": z_score(amount, F.col("sender_p2p_count"), F.col("sender_p2p_mean"), F.col("sender_p2p_std")),
            "recipient_p2p_z_score": z_score(
                amount, F.col("recipient_p2p_count"), F.col("recipient_p2p_mean"), F.col("recipient_p2p_std")
            ),
            "sender_p2p_amount_ratio": amount_ratio(amount, F.col("sender_p2p_count"), F.col("sender_p2p_mean")),
            "recipient_p2p_amount_ratio": amount_ratio(
                amount, F.col("recipient_p2p_count"), F.col("recipient_p2p_mean")
            ),
            **calendar_columns("EventTime"),
        }
    )
    return out.select(*keep, *[c for c in FEATURE_COLUMNS if c not in keep])
