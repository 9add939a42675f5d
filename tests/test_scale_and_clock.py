"""Results that must not depend on the session's time zone, on hot keys or on how close values lie."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transferwatch.functions.columns import epoch_micros, hour_start, month_start, ntz_literal
from transferwatch.operators import metrics as M
from transferwatch.operators import splits
from transferwatch.operators.batch_features import batch_features
from transferwatch.operators.joins import join_profile
from transferwatch.sources.tables import load_p2p_log, load_trans_log, scan_p2p_log
from transferwatch.streaming.jobs import merge_pair_moments
from tests.helpers import assert_same_rows


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_that_a_clock_change_skips_keep_their_order(new_york):
    times = ["2023-03-12 01:59:59.999999", "2023-03-12 02:10:00", "2023-03-12 03:00:00", "2023-03-12 03:05:00.000001"]
    df = new_york.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = df.select("t", epoch_micros("t").alias("us"), hour_start("t").alias("h"), month_start("t").alias("m")).orderBy("us").collect()
    for r, text in zip(got, times, strict=True):
        t = dt.datetime.fromisoformat(text)
        assert (r.t, r.us) == (t, (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
        assert r.h == t.replace(minute=0, second=0, microsecond=0) and r.m == dt.datetime(2023, 3, 1)


@pytest.fixture
def small_partitions(spark):
    """Sizes at which Spark splits the joins of small test tables as it would split large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _split_joins(df, *values):
    """How many joins Spark split while it summed ``values`` over all rows."""
    total = df.groupBy().agg(*(F.sum(F.col(v).cast("double")) for v in values))
    total.collect()
    return total._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("skew=true")


def test_a_hot_sender_is_split_over_tasks(spark, small_partitions):
    rows = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("UserID"), F.rand(1).alias("x")).repartition(20)
    profile = rows.groupBy("UserID").agg(F.count("*").alias("n"))
    joined = join_profile(rows, profile, ["UserID"])
    assert joined.filter("UserID = 0 and n = 200000").count() == 200_000
    assert _split_joins(joined, "n", "x") == 1


def test_a_hot_sender_of_a_delivery_is_split_over_tasks(spark, small_partitions):
    """Made-up transfers: half of the history and of the delivery come from one sender."""
    time = F.expr("timestamp_ntz '2023-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 1000000)")
    sender = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    rows = spark.range(300_000).select(time.alias("EventTime"), sender.alias("UserID"), (F.col("id") + 1).alias("RecipientID"), F.rand(1).alias("Amount"), F.lit("USD").alias("Currency")).repartition(20)
    trans = rows.select("EventTime", "UserID", F.col("RecipientID").alias("MerchantID"), "Amount", F.lit("US").alias("Country"), F.lit(1).alias("TransactionSuccessful"))
    cutoff = dt.datetime(2024, 1, 1)
    features = batch_features(rows.withColumn("cutoff", ntz_literal(cutoff)), rows, trans, [cutoff], [])
    assert _split_joins(features, "Amount", "sender_p2p_count", "sender_trans_count") >= 1


def test_a_hot_sender_of_a_stream_is_split_over_tasks(spark, small_partitions):
    sender = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    pairs = spark.range(400_000).select(sender.alias("UserID"), F.col("id").alias("RecipientID"), *(F.rand(i).alias(c) for i, c in enumerate(["s", "mn", "mx"])), F.lit(1).alias("n"), F.lit(0.0).alias("m2"))
    profiles = merge_pair_moments(pairs.repartition(20))
    assert _split_joins(profiles, "sender_p2p_std") == 1


def test_approximate_auc_keeps_its_bound_on_crowded_scores(spark):
    # Nearly all scores lie within a billionth of each other; one outlier stretches the histogram.
    rows = [("v", 0.5 + i * 1e-12, int(i % 7 == 0 or i > 1900)) for i in range(2000)] + [("v", 1e6, 0), ("one class", 0.5, 0)]
    df = spark.createDataFrame(rows, "model_version string, fraud_score double, IsFraud int")
    exact = {r.model_version: r.roc_auc for r in M.roc_auc(df, ["model_version"]).collect()}
    found = {r.model_version: r.roc_auc_approx for r in M.approx_roc_auc(df, ["model_version"], bins=64).collect()}
    assert found["v"] == pytest.approx(exact["v"], abs=0.002)
    assert found["one class"] is None and exact["one class"] is None
    assert M.approx_roc_auc(df.limit(0), ["model_version"]).count() == 0


def test_currency_summaries_add_up(spark, sf01):
    p2p, trans = load_p2p_log(spark, sf01), load_trans_log(spark, sf01)
    b = splits.split_boundaries(p2p)
    columns = ["p2p_rows", "fraud_rows", "unseen_senders", "unseen_recipients"]
    parts = splits.split_summary_by_currency(p2p, b).groupBy("period").agg(*(F.sum(c).alias(c) for c in columns))
    whole = splits.split_summary(spark, p2p, trans, b).select("period", *columns)
    assert_same_rows(parts, ["period", *columns], [tuple(r) for r in whole.collect()])


def test_an_unnamed_index_column_of_a_csv_log_is_read(spark, tmp_path):
    (tmp_path / "log.csv").write_text(",EventTime,UserID,RecipientID,Amount,Currency,IsFraud\n4,2023-01-02 03:04:05,1,2,3.5,USD,0\n")
    row = scan_p2p_log(spark, str(tmp_path / "log.csv"), "csv").first()
    assert (row.row_idx, row.EventTime, row.Amount) == (4, dt.datetime(2023, 1, 2, 3, 4, 5), 3.5)
