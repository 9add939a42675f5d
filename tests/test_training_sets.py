"""Training feature sets of every period, extra columns and stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from transferwatch.operators import splits
from transferwatch.operators.features import build_features
from transferwatch.operators.validation import ValidationError
from transferwatch.plans import history, training
from transferwatch.schema import FEATURE_COLUMNS
from transferwatch.sources import store
from transferwatch.sources.tables import load_p2p_log, load_trans_log
from transferwatch.sources.workspace import new_run_id, workspace_path


def test_each_period_sees_the_history_before_its_start(spark, sf01):
    p2p, trans = load_p2p_log(spark, sf01), load_trans_log(spark, sf01)
    b = splits.split_boundaries(p2p)
    table = training.training_feature_sets_job(spark, sf01)
    periods = {"model_train": (b.history_end, b.validation_start), "validation": (b.validation_start, b.test_start), "test": (b.test_start, None)}
    for name, (start, end) in periods.items():
        rows = splits.between(p2p, start, end)
        expected = build_features(rows, splits.before(p2p, start), splits.before(trans, start), keep=["row_idx", "EventTime", "IsFraud"])
        found = table.filter(F.col("split") == name).withColumn("IsFraud", F.col("__target__"))
        columns = ["row_idx", "EventTime", "IsFraud", *FEATURE_COLUMNS]
        assert_same_rows(found, columns, [tuple(r[c] for c in columns) for r in expected.collect()], rel=1e-9, abs_tol=1e-5)


def test_pairs_are_shuffled_once_for_all_periods(spark, sf001):
    p2p, trans = load_p2p_log(spark, sf001), load_trans_log(spark, sf001)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # a plan as for large logs
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = training.period_features(p2p, trans, splits.split_boundaries(p2p))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("ReusedExchange") >= 2 and "Window" not in plan


def test_scans_and_splits_keep_extra_columns(spark, sf001, tmp_path):
    for name in ("p2p_log", "trans_log", "p2p_batch"):
        spark.read.parquet(f"{sf001}/{name}.parquet").withColumn("branch", F.lit("x")).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = [history.scan_p2p_log_job, history.scan_trans_log_job, history.scan_p2p_batch_job, history.split_p2p_job, history.split_trans_aligned_job, history.warmup_split_job]
    for job in jobs:
        assert job(spark, str(tmp_path)).filter("branch = 'x'").count() == job(spark, sf001).count() > 0


def test_a_named_extra_column_reaches_the_model_and_its_bundle(spark, sf01):
    # Made-up columns: one gives the label away, the other must change nothing.
    p2p = load_p2p_log(spark, sf01).withColumn("flag", F.col("IsFraud").cast("double"))
    trans = load_trans_log(spark, sf01)
    train = lambda noise: training.train_with_extra_features(spark, p2p.withColumn("noise", noise), trans, ["flag"], rounds=20)
    first, second = train(F.lit(1.0)), train(F.col("row_idx").cast("double"))
    scores = {r.row_idx: r.fraud_score for r in first.collect()}
    assert scores == {r.row_idx: r.fraud_score for r in second.collect()}
    rows = first.collect()
    assert min(r.fraud_score for r in rows if r.IsFraud) > max(r.fraud_score for r in rows if not r.IsFraud)
    bad = {"absent": p2p, "Currency": p2p, "holes": p2p.withColumn("holes", F.when(F.col("row_idx") > 5, 1.0))}
    for column, log in bad.items():
        with pytest.raises(ValidationError):
            training.train_with_extra_features(spark, log, trans, [column], rounds=1)


def test_a_stored_table_without_its_label_is_refused(spark):
    rows, path = spark.range(3), workspace_path(spark, "no_label", new_run_id())
    with pytest.raises(store.MissingArtifactError):
        store.save_feature_table(spark, rows, path)
    rows.write.parquet(f"{path}/rows")
    with pytest.raises(store.MissingArtifactError):
        store.read_feature_data(spark, f"{path}/rows")


def test_encoded_values_see_only_earlier_rows(spark):
    from transferwatch.operators.model import encode_scoring, encode_training, fit_encoding

    # Sender 1: fraud, then two transfers at one instant; sender 2: one transfer.  Frauds: 2 of 4, so the prior is 0.5.
    times = ["2023-01-01 00:00:00", "2023-01-02 00:00:00", "2023-01-02 00:00:00", "2023-01-03 00:00:00"]
    rows = spark.createDataFrame([(i, t, u, y) for i, (t, u, y) in enumerate(zip(times, (1, 1, 1, 2), (1, 0, 1, 0)))], "i int, t string, UserID long, y int")
    rows = rows.select("i", F.col("t").cast("timestamp_ntz").alias("EventTime"), "UserID", "y")
    encoding = fit_encoding(rows, "y", ["UserID"])
    trained = {r.i: r.UserID_te for r in encode_training(rows, encoding, "y").collect()}
    assert trained == {0: 0.5, 1: 0.75, 2: 0.75, 3: 0.5}  # (1 fraud + 0.5) / (1 row + 1) for both tied rows
    later = spark.createDataFrame([(1,), (2,), (3,)], "UserID long")
    scored = {r.UserID: r.UserID_te for r in encode_scoring(later, encoding).collect()}
    assert scored == {1: 2.5 / 4, 2: 0.25, 3: 0.5}


def test_busy_values_are_counted_like_others(spark, monkeypatch):
    from transferwatch.operators import model

    # Sender 0 has half of the rows, the others a few each; some transfers share an instant.
    rows = [(i, i // 3 * 7 % 50, 0 if i % 2 else i % 7 + 1, int(i % 5 == 0)) for i in range(200)]
    train = spark.createDataFrame(rows, "i int, s int, UserID long, y int")
    train = train.withColumn("EventTime", F.expr("timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, 0, s)"))
    expected = {}
    for i, s, u, _ in rows:
        earlier = [y for _, t, v, y in rows if v == u and t < s]
        expected[i] = (sum(earlier) + 0.2) / (len(earlier) + 1)
    for parts in (1, 4, 1000):  # no value is busy, one is, all are
        monkeypatch.setattr(model, "MOST_BUSY", parts)
        encoding = model.fit_encoding(train, "y", ["UserID"])
        assert {r.i: r.UserID_te for r in model.encode_training(train, encoding, "y").collect()} == pytest.approx(expected)
    assert all("/models/encoding/" in file for file in encoding.tables["UserID"].inputFiles())
