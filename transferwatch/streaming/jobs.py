"""Structured Streaming jobs over landing folders where new files arrive.

Each job reads a landing folder as a file stream, keeps its progress (source
offsets and aggregation state) in a checkpoint folder, and publishes through
``EpochSink``.  Running a job again with the same folders resumes where it
stopped: no file is read twice, no micro-batch is published twice.  The jobs
use ``availableNow`` triggers, so a run processes everything that has arrived
and then stops; a long-running deployment uses a processing-time trigger with
the same plan.

Late rows are counted by design: the aggregations keep their state without a
watermark, which is bounded because the keys are senders, calendar hours or
model versions, not events.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferwatch.functions.columns import hour_start, ntz_literal
from transferwatch.operators.batch_features import cutoff_groups
from transferwatch.operators.joins import join_profile
from transferwatch.operators.metrics import LABEL, SCORE
from transferwatch.operators.validation import batch_report, parse_batch_times
from transferwatch.schema import P2P_BATCH_COLUMNS, P2P_LOG_COLUMNS, SCORED_TRANSFERS_COLUMNS
from transferwatch.sources.history_totals import HistoryTotals
from transferwatch.sources.workspace import stored
from transferwatch.streaming.sink import EpochSink


def _schema(columns: dict[str, str]) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in columns.items()))


def _stream(spark: SparkSession, landing_dir: str, columns: dict[str, str], files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(_schema(columns))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _run(query_df: DataFrame, sink: EpochSink, checkpoint: str, mode: str) -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_sender_profiles(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Sender profiles kept current as transfers arrive; returns the profiles published so far.

    The stream keeps per directed pair its count, sum, central second moment
    and extremes (a pair's state never depends on other pairs, so the state is
    spread over all keys); the profile merges a sender's pairs: counts and sums
    add, spreads merge around the sender mean, distinct recipients are the
    pairs.
    """
    transfers = _stream(spark, landing_dir, P2P_LOG_COLUMNS, files_per_trigger)
    v = F.col("Amount")
    pairs = transfers.groupBy("UserID", "RecipientID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("s"),
        (F.coalesce(F.var_pop(v), F.lit(0.0)) * F.count(F.lit(1))).alias("m2"),
        F.min(v).alias("mn"),
        F.max(v).alias("mx"),
    )
    sink = EpochSink(spark, f"{state_dir}/pairs", ["UserID", "RecipientID"])
    _run(pairs, sink, f"{state_dir}/checkpoint", "update")
    latest = sink.latest()
    if latest is None:
        return spark.createDataFrame(
            [],
            "UserID bigint, sender_p2p_count bigint, sender_p2p_mean double, sender_p2p_sum double, "
            "sender_p2p_std double, sender_unique_recipients bigint",
        )
    return merge_pair_moments(latest)


def merge_pair_moments(pairs: DataFrame) -> DataFrame:
    """Sender profiles from per-pair (n, s, m2, mn, mx) states."""
    per_user = pairs.groupBy("UserID").agg(
        F.sum("n").alias("u_n"), F.sum("s").alias("u_s"), F.min("mn").alias("u_mn"), F.max("mx").alias("u_mx")
    )
    joined = join_profile(pairs, per_user, ["UserID"], "inner")
    mean_u = F.col("u_s") / F.col("u_n")
    mean_p = F.col("s") / F.col("n")
    merged = joined.groupBy("UserID", "u_n", "u_s", "u_mn", "u_mx").agg(
        (F.sum("m2") + F.sum(F.col("n") * (mean_p - mean_u) * (mean_p - mean_u))).alias("u_m2"),
        F.count(F.lit(1)).alias("pairs"),
    )
    spread = F.sqrt(F.greatest(F.col("u_m2"), F.lit(0.0)) / (F.col("u_n") - 1))
    std = F.when((F.col("u_n") > 1) & (F.col("u_mn") < F.col("u_mx")), spread).otherwise(0.0)
    return merged.select(
        "UserID",
        F.col("u_n").cast("long").alias("sender_p2p_count"),
        (F.col("u_s") / F.col("u_n")).alias("sender_p2p_mean"),
        F.col("u_s").alias("sender_p2p_sum"),
        std.alias("sender_p2p_std"),
        F.col("pairs").cast("long").alias("sender_unique_recipients"),
    )


def stream_hourly_transfers(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Transfers, confirmed fraud and amounts per calendar hour of event time, late rows included."""
    transfers = _stream(spark, landing_dir, P2P_LOG_COLUMNS, files_per_trigger)
    hourly = transfers.groupBy(hour_start("EventTime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.when(F.col("IsFraud") == 1, 1).otherwise(0)).cast("long").alias("fraud_transfers"),
        F.sum("Amount").alias("amount_sum"),
    )
    sink = EpochSink(spark, f"{state_dir}/hours", ["hour_start"])
    _run(hourly, sink, f"{state_dir}/checkpoint", "update")
    latest = sink.latest()
    if latest is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, transfers bigint, fraud_transfers bigint, amount_sum double")
    return latest.select("hour_start", "transfers", "fraud_transfers", "amount_sum")


def stream_confusion_counts(
    spark: SparkSession, landing_dir: str, state_dir: str, t: float = 0.5, files_per_trigger: int | None = 1
) -> DataFrame:
    """Running TN, FP, FN, TP, scored rows and alerts per model version as scores arrive."""
    scores = _stream(spark, landing_dir, SCORED_TRANSFERS_COLUMNS, files_per_trigger)
    s, y = F.col(SCORE), F.col(LABEL)
    alert = s >= F.lit(t)
    labelled = s.isNotNull() & y.isNotNull()

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    counts = scores.groupBy("model_version").agg(
        n(labelled & (y != 1) & ~alert).alias("TN"),
        n(labelled & (y != 1) & alert).alias("FP"),
        n(labelled & (y == 1) & ~alert).alias("FN"),
        n(labelled & (y == 1) & alert).alias("TP"),
        F.count(s).alias("scored_rows"),
        n(alert).alias("alerts"),
    )
    sink = EpochSink(spark, f"{state_dir}/versions", ["model_version"])
    _run(counts, sink, f"{state_dir}/checkpoint", "update")
    latest = sink.latest()
    if latest is None:
        return spark.createDataFrame(
            [], "model_version string, TN bigint, FP bigint, FN bigint, TP bigint, scored_rows bigint, alerts bigint"
        )
    return latest.select("model_version", "TN", "FP", "FN", "TP", "scored_rows", "alerts")


def announce_deliveries(deliveries: DataFrame, inbox_dir: str) -> None:
    """Tell ``stream_batch_features`` of folders (``path``) whose files have all arrived: one small file for each."""
    deliveries.select("path").write.mode("append").option("maxRecordsPerFile", 1).text(inbox_dir)


def stream_batch_features(
    spark: SparkSession, inbox_dir: str, history: HistoryTotals, state_dir: str, deliveries_per_trigger: int = 64
) -> DataFrame:
    """Featurize delivery batches as they land; each batch against history before its own earliest row.

    The stream reads announcements, not the deliveries' own files, so a delivery may have any number
    of files and is never divided over micro-batches; one folder holds whole batches.  A micro-batch reads the
    stored totals of earlier months and the rows of its cutoffs' months, never the whole logs.  Each batch's
    cutoff comes from its own rows, never from the stream's progress.  Returns all published rows.
    """
    schema = _schema(P2P_BATCH_COLUMNS)
    sink = EpochSink(spark, f"{state_dir}/features")

    def featurize(announced: DataFrame, epoch_id: int) -> None:
        folders = [r[0] for r in announced.distinct().collect()]  # at most ``deliveries_per_trigger``
        if folders:
            sink(delivery_features(spark.read.schema(schema).parquet(*folders), history), epoch_id)

    q = (
        spark.readStream.option("maxFilesPerTrigger", deliveries_per_trigger).text(inbox_dir).writeStream.foreachBatch(featurize)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = sink.published()
    if rows is None:
        return delivery_features(spark.createDataFrame([], schema), history)
    return rows.drop("_epoch")


def delivery_features(batch: DataFrame, history: HistoryTotals) -> DataFrame:
    """Features of the rows of every accepted batch that has history in both logs."""
    start = history.start() or _dt.datetime.max
    accepted = batch_report(batch).filter("status = 'accepted'").filter(F.col("min_time") > ntz_literal(start))
    accepted = stored(accepted.select("batch_id", F.col("min_time").alias("cutoff")), "streaming", "accepted")
    rows = parse_batch_times(batch)
    keep = ["batch_id", "row_idx", "EventTime"]
    # With nothing to score the join is empty; any cutoff then yields the empty feature table.
    parts = [
        history.features(rows.join(part, "batch_id"), cutoffs or [_dt.datetime(1970, 1, 1)], keep)
        for part, cutoffs in cutoff_groups(accepted)
    ]
    return reduce(DataFrame.unionByName, parts)
