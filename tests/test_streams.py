"""Streaming jobs against the batch results, and the snapshots of their sink."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from transferwatch.functions.columns import hour_start
from transferwatch.sources.tables import load_p2p_log
from transferwatch.sources.workspace import new_run_id, workspace_path
from transferwatch.streaming.jobs import  stream_hourly_transfers
from transferwatch.streaming.sink import EpochSink


def _run_dir(spark):
    return workspace_path(spark, "stream_tests", new_run_id())


def test_hourly_counts_equal_the_table(spark, sf001):
    p2p, run = load_p2p_log(spark, sf001), _run_dir(spark)
    p2p.repartition(3).write.parquet(f"{run}/landing")
    got = stream_hourly_transfers(spark, f"{run}/landing", f"{run}/state")
    expected = p2p.groupBy(hour_start("EventTime").alias("hour_start")).agg(
        F.count("*"), F.count_if(F.col("IsFraud") == 1), F.sum("Amount"))
    assert_same_rows(got, got.columns, [tuple(r) for r in expected.collect()], abs_tol=1e-6)


def test_snapshots_replace_older_updates(spark):
    sink = EpochSink(spark, _run_dir(spark), ["k"], snapshot_every=3)
    for epoch, (k, v) in enumerate([("a", 1), ("b", 1), ("a", 2), ("c", 1), ("c", 1), ("b", 5), ("a", 9)]):
        update = spark.createDataFrame([(k, v)], "k string, v long")
        sink(update, epoch)
        sink(update, epoch)  # a micro-batch may run again
    assert {r.k: r.v for r in sink.latest().collect()} == {"a": 9, "b": 5, "c": 1}
    assert {r["_epoch"] for r in sink.published().collect()} == {5, 6}
