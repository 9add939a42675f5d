"""Replay of the test period through a saved model, one day at a time, as production would have run it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.operators import splits
from transferwatch.operators.batch_features import batch_features, history_counts
from transferwatch.plans.inference import score_batches
from transferwatch.plans.training import saved_bundle
from transferwatch.sources.store import Bundle
from transferwatch.sources.tables import load_p2p_log, load_trans_log
from transferwatch.sources.workspace import stored

COUNTS = ["TN", "FP", "FN", "TP"]


class NoHistoryError(ValueError):
    """A day can't be scored because a log holds nothing before it."""


def replay_days(transfers: DataFrame, p2p: DataFrame, trans: DataFrame, bundle: Bundle) -> DataFrame:
    """Alerts and misses of ``bundle`` on each calendar date of ``transfers``.

    A date is scored as one delivery: all its rows see the history of both logs before its earliest transfer.
    The labels are only counted, never shown to the model.
    """
    fraud = F.coalesce(F.col("IsFraud") == 1, F.lit(False))
    rows = transfers.withColumns({"event_date": F.to_date("EventTime"), "fraud": fraud})
    days = stored(rows.groupBy("event_date").agg(
        F.min("EventTime").alias("cutoff"), F.count(F.lit(1)).alias("rows"), F.count_if("fraud").alias("fraud_rows")
    ), "replay", "days")
    cutoffs = sorted(r["cutoff"] for r in days.select("cutoff").collect())  # one for each date
    days = stored(history_counts(p2p, trans, days, cutoffs), "replay", "histories")
    bare = days.filter("p2p_history_rows = 0 or trans_history_rows = 0").orderBy("event_date").first()
    if bare:
        raise NoHistoryError(f"no history before {bare['cutoff']} in one of the logs")
    if not cutoffs:
        return days.select("*", F.lit(bundle.threshold).alias("threshold"), *(F.lit(0).cast("long").alias(c) for c in COUNTS))

    dated = rows.join(days.select("event_date", "cutoff"), "event_date")
    scored = score_batches(batch_features(dated, p2p, trans, cutoffs, ["event_date", "fraud"]), bundle)
    fraud, alert = F.col("fraud"), F.col("is_fraud_pred") == 1
    outcomes = dict(zip(COUNTS, (~fraud & ~alert, ~fraud & alert, fraud & ~alert, fraud & alert)))
    counts = scored.groupBy("event_date").agg(*(F.count_if(c).alias(name) for name, c in outcomes.items()))
    return days.join(counts, "event_date").withColumn("threshold", F.lit(bundle.threshold))


def replay_saved_model_job(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """The test period replayed day by day with a saved bundle (the newest by default), without training."""
    bundle = saved_bundle(spark, bundle_path)
    p2p, trans = load_p2p_log(spark, tables_dir), load_trans_log(spark, tables_dir)
    test = splits.between(p2p, splits.split_boundaries(p2p).test_start, None)
    return replay_days(test, p2p, trans, bundle).select(
        "event_date", "cutoff", "p2p_history_rows", "trans_history_rows", "rows", "fraud_rows", "threshold", *COUNTS
    )
