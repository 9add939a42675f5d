"""What was known of an alert's pair, sender and recipient just before the alert.

Every alert has an instant of its own, so history can't be frozen at a few
cutoffs.  Instead history is aggregated per key and instant, and each alert reads
running totals: those of the key's earlier hours plus those of its own hour so
far.  No task ever holds more of a busy account than one hour of instants, or one
row for each of its hours.

Alerts are few beside transfers.  The log is therefore first cut down to the senders and the recipients
of alerts, in one pass for each, and only what is left is aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferwatch.functions.columns import hour_start
from transferwatch.operators.joins import join_profile
from transferwatch.sources.workspace import stored

ALERT_COLUMNS = ["score_id", "model_version", "EventTime", "UserID", "RecipientID", "Amount", "fraud_score"]


def totals_before(events: DataFrame, requests: DataFrame, keys: list[str], totals: dict[str, str]) -> DataFrame:
    """For each different request (``keys``, ``EventTime``): totals over the events of its keys strictly before it.

    ``totals`` maps columns of ``events`` to ``sum``, ``min`` or ``max``.
    """
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    asked = requests.select(*keys, "EventTime").distinct()
    events = events.join(asked.select(*keys).distinct(), keys, "left_semi")
    stacked = events.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    instants = stacked.groupBy(*keys, "EventTime").agg(
        F.max("_asked").alias("_asked"), *(merge[how](c).alias(c) for c, how in totals.items())
    ).withColumn("_hour", hour_start("EventTime"))

    def upto_previous(by: list[str], order: str) -> list[Column]:
        earlier = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [merge[how](c).over(earlier).alias(c) for c, how in totals.items()]

    hours = instants.groupBy(*keys, "_hour").agg(*(merge[how](c).alias(c) for c, how in totals.items()))
    whole_hours = hours.select(*keys, "_hour", *upto_previous(keys, "_hour"))
    this_hour = instants.select(*keys, "EventTime", "_hour", "_asked", *upto_previous([*keys, "_hour"], "EventTime")).filter("_asked")
    both = this_hour.drop("_asked").unionByName(
        this_hour.select(*keys, "EventTime", "_hour").join(whole_hours, [*keys, "_hour"])
    )
    return both.groupBy(*keys, "EventTime").agg(*(merge[how](c).alias(c) for c, how in totals.items()))


def alert_case_files(scores: DataFrame, transfers: DataFrame, threshold: float) -> DataFrame:
    """Every row of ``scores`` at or above ``threshold`` with the history of its pair, sender and recipient.

    History is every row of ``transfers`` strictly before the alert's own time.  A score that is null or NaN is no alert.
    """
    # Both are read several times, and Spark plans joins by the size of what is stored.
    alerts = scores.filter((F.col("fraud_score") >= threshold) & ~F.isnan("fraud_score")).select(*ALERT_COLUMNS)
    alerts = stored(alerts, "case_files", "alerts")

    def of_alerts(account: str, *columns: str) -> DataFrame:
        """Transfers whose ``account`` column holds one of an alert."""
        accounts = alerts.select(account).distinct()
        found = join_profile(transfers.select("UserID", "RecipientID", "EventTime", *columns), accounts, [account], "left_semi")
        return stored(found, "case_files", "transfers")

    sent, received = of_alerts("UserID", "Amount"), of_alerts("RecipientID", "IsFraud")
    one = F.lit(1).cast("long")
    pair = totals_before(
        sent.select("UserID", "RecipientID", "EventTime", one.alias("pair_transfers"), F.col("EventTime").alias("pair_first_seen")),
        alerts, ["UserID", "RecipientID"], {"pair_transfers": "sum", "pair_first_seen": "min"},
    )
    amount = F.when(~F.isnan("Amount"), F.col("Amount"))
    sender = totals_before(
        sent.select("UserID", "EventTime", one.alias("sender_transfers"), amount.alias("sender_max_amount")),
        alerts, ["UserID"], {"sender_transfers": "sum", "sender_max_amount": "max"},
    )
    # A sender counts once for a recipient: at its first transfer.
    new_senders = received.groupBy("RecipientID", "UserID").agg(F.min("EventTime").alias("EventTime")).select(
        "RecipientID", "EventTime", F.when(F.col("UserID").isNotNull(), one).alias("recipient_senders")
    )
    incoming = received.select(
        "RecipientID", "EventTime", one.alias("recipient_transfers"), (F.col("IsFraud") == 1).cast("long").alias("recipient_frauds")
    )
    recipient = totals_before(
        incoming.unionByName(new_senders, allowMissingColumns=True), alerts, ["RecipientID"],
        {"recipient_transfers": "sum", "recipient_senders": "sum", "recipient_frauds": "sum"},
    )
    rows = join_profile(alerts, pair, ["UserID", "RecipientID", "EventTime"])
    rows = join_profile(rows, sender, ["UserID", "EventTime"])
    rows = join_profile(rows, recipient, ["RecipientID", "EventTime"])
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rows.select(
        *ALERT_COLUMNS, count("pair_transfers"), "pair_first_seen", count("sender_transfers"), "sender_max_amount",
        count("recipient_transfers"), count("recipient_senders"), count("recipient_frauds"),
    )
