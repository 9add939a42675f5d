"""Small hand-built inputs with values worked out by hand: features, split ties, scores, reports."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from transferwatch.operators import metrics as M
from transferwatch.operators import splits
from transferwatch.operators.features import LeakageError, build_features

P2P = "row_idx bigint, EventTime timestamp_ntz, UserID bigint, RecipientID bigint, Amount double, Currency string, IsFraud int"
TRANS = "EventTime timestamp_ntz, UserID bigint, MerchantID bigint, Amount double, Country string, TransactionSuccessful int"
A, B, C, X, Y, Z = 1, 2, 3, 24, 25, 26


def t(day, hour=0, month=1):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture()
def history_tables(spark):
    p2p = spark.createDataFrame(
        [
            (1, t(1, 9), A, X, 10.0, "USD", 0),
            (2, t(2, 9), A, X, 20.0, "USD", 0),
            (3, t(3, 9), A, Y, 30.0, "EUR", 1),
            (4, t(4, 9), B, X, 60.0, "USD", 0),
        ],
        P2P,
    )
    trans = spark.createDataFrame(
        [
            (t(1, 12), A, 101, 5.0, "DE", 1),
            (t(2, 12), A, 102, 15.0, "DE", 0),
            (t(3, 12), C, 101, 7.0, "FR", 1),
        ],
        TRANS,
    )
    return p2p, trans


def test_features_of_four_kinds_of_sender(spark, history_tables):
    p2p, trans = history_tables
    current = spark.createDataFrame(
        [
            (10, t(5, 23), A, X, 40.0, "USD", 0),
            (11, t(6, 0), B, Y, 61.0, "EUR", 1),
            (12, t(7, 12), C, Z, 5.0, "USD", 0),
            (13, dt.datetime(2024, 2, 5, 8), X, A, 9.0, "USD", 0),
            (14, t(6, 0), A, X, 40.0, "USD", 0),
        ],
        P2P,
    )
    rows = {r["row_idx"]: r for r in build_features(current, p2p, trans, keep=["row_idx"]).collect()}
    a = rows[10]
    assert (a.sender_p2p_count, a.sender_p2p_mean, a.sender_p2p_sum, a.sender_unique_recipients) == (3, 20.0, 60.0, 2)
    assert a.sender_p2p_std == pytest.approx(10.0) and a.sender_p2p_z_score == pytest.approx(2.0, rel=1e-6)
    assert a.sender_p2p_amount_ratio == pytest.approx(2.0, rel=1e-6)
    assert (a.recipient_p2p_count, a.recipient_p2p_mean, a.recipient_unique_senders) == (3, 30.0, 2)
    assert a.recipient_p2p_std == pytest.approx(26.457513, rel=1e-6)
    assert a.recipient_p2p_z_score == pytest.approx(0.377964, rel=1e-5)
    assert (a.sender_trans_count, a.sender_trans_mean, a.sender_trans_sum) == (2, 10.0, 20.0)
    assert a.sender_trans_std == pytest.approx(7.071068, rel=1e-6)
    assert (a.sender_unique_merchant, a.trans_success_rate, a.trans_unique_countries) == (2, 0.5, 1)
    assert a.pairs_p2p_count == 2
    assert (a.hour, a.dayofweek, a.month, a.is_weekend) == (23, 4, 1, 0)

    b = rows[11]
    assert (b.sender_p2p_count, b.sender_p2p_std) == (1, 0.0)
    assert b.sender_p2p_z_score == pytest.approx(1_000_000.0)
    assert b.recipient_p2p_z_score == pytest.approx(31_000_000.0)
    assert b.sender_p2p_amount_ratio == pytest.approx(1.016667, rel=1e-6)
    assert (b.hour, b.dayofweek, b.is_weekend) == (0, 5, 1)

    c = rows[12]
    assert (c.sender_p2p_count, c.sender_trans_count, c.sender_trans_mean, c.trans_success_rate) == (0, 1, 7.0, 1.0)
    assert (c.sender_p2p_z_score, c.hour, c.dayofweek, c.is_weekend) == (0.0, 12, 6, 1)

    x = rows[13]
    assert (x.sender_p2p_count, x.recipient_p2p_count, x.pairs_p2p_count) == (0, 0, 0)
    assert (x.hour, x.dayofweek, x.month, x.is_weekend) == (8, 0, 2, 0)

    # Frozen history: a second A->X transfer in the same period sees the same profile.
    assert (rows[14].sender_p2p_count, rows[14].pairs_p2p_count) == (3, 2)


def test_leakage_guard_rejects_history_at_period_start(spark, history_tables):
    p2p, trans = history_tables
    current = spark.createDataFrame([(10, t(4, 9), A, X, 1.0, "USD", 0)], P2P)
    with pytest.raises(LeakageError):
        build_features(current, p2p, trans)


def test_split_with_a_tie_sends_tied_rows_to_the_later_split(spark):
    days = list(range(1, 16)) + [16, 16, 17, 18, 19]
    p2p = spark.createDataFrame([(i, t(d), A, X, 1.0, "USD", 0) for i, d in enumerate(days)], P2P)
    b = splits.split_boundaries(p2p)
    assert (b.n, b.validation_start, b.test_start) == (20, t(16), t(18))
    assert (b.n_train, b.history_end) == (15, t(4))
    counts = {r["split"]: r["count"] for r in splits.label_splits(p2p, b).groupBy("split").count().collect()}
    assert counts == {"train": 15, "validation": 3, "test": 2}
    roles = {r["role"]: r["count"] for r in splits.warmup_roles(p2p, b).groupBy("role").count().collect()}
    assert roles == {"warmup": 3, "model_train": 12}


def test_split_of_an_empty_log_is_an_error(spark):
    with pytest.raises(ValueError):
        splits.split_boundaries(spark.createDataFrame([], P2P))


SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.3, 0), (0.3, 1), (0.1, 0)]


def _scores(spark, pairs):
    return spark.createDataFrame([("v", s, y) for s, y in pairs], "model_version string, fraud_score double, IsFraud int")


def test_curve_threshold_auc_and_average_precision(spark):
    rows = _scores(spark, SCORES)
    curve = {r.threshold: r for r in M.precision_recall_curve(rows, ["model_version"]).collect()}
    assert [(curve[s].tp, curve[s].fp) for s in (0.9, 0.8, 0.6, 0.4, 0.3, 0.1)] == [
        (1, 0), (2, 1), (3, 1), (3, 2), (4, 3), (4, 4)
    ]
    best = M.best_threshold(M.precision_recall_curve(rows, ["model_version"]), ["model_version"], 0.7).first()
    assert (best.threshold, best.precision, best.recall) == (0.6, 0.75, 0.75)
    cm = M.confusion_matrix(rows, ["model_version"], 0.6).first()
    assert (cm.TN, cm.FP, cm.FN, cm.TP) == (3, 1, 1, 3)
    ranking = M.ranking_metrics(rows, ["model_version"]).first()
    assert ranking.roc_auc == pytest.approx(0.75)
    assert ranking.average_precision == pytest.approx(0.747024, abs=1e-6)
    approx = M.approx_roc_auc(rows, ["model_version"]).first()
    assert abs(approx.roc_auc_approx - 0.75) <= 0.002


def test_equal_precisions_pick_the_lowest_threshold(spark):
    rows = _scores(spark, [(0.9, 0), (0.8, 1), (0.7, 0), (0.6, 1)])
    best = M.best_threshold(M.precision_recall_curve(rows, ["model_version"]), ["model_version"], 0.5).first()
    assert best.threshold == 0.6


def test_no_positives_gives_no_threshold_and_null_auc(spark):
    rows = _scores(spark, [(0.9, 0), (0.2, 0)])
    assert M.best_threshold(M.precision_recall_curve(rows, ["model_version"]), ["model_version"]).count() == 0
    report = M.evaluation_report(rows, ["model_version"], 0.5).first()
    assert report.roc_auc is None and (report.TN, report.FP, report.FN, report.TP) == (1, 1, 0, 0)


def test_published_report_is_reproduced_from_its_counts(spark):
    counts = spark.createDataFrame([("v", 246485, 39, 51, 128)], "model_version string, TN long, FP long, FN long, TP long")
    r = M.classification_report(counts, ["model_version"]).first()
    expected = {
        "precision_0": 0.999793133660, "recall_0": 0.999841800393, "f1_0": 0.999817466434,
        "precision_1": 0.766467065868, "recall_1": 0.715083798883, "f1_1": 0.739884393064,
        "macro_precision": 0.883130099764, "macro_recall": 0.857462799638, "macro_f1": 0.869850929749,
        "weighted_precision": 0.999623839545, "weighted_recall": 0.999635188871, "weighted_f1": 0.999628867106,
        "accuracy": 0.999635188871,
    }
    for k, v in expected.items():
        assert math.isclose(r[k], v, abs_tol=5e-13), (k, r[k], v)
    assert (r.support_0, r.support_1) == (246524, 179)


def test_order_statistics_match_a_sorted_list_under_heavy_ties(spark):
    import random

    from transferwatch.operators.order_stats import time_order_statistics

    rng = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    # One instant holds a third of the rows, like a bulk payout; the rest are spread out.
    times = [base + dt.timedelta(days=40)] * 1000 + [
        base + dt.timedelta(microseconds=rng.randrange(0, 365 * 86400 * 10**6)) for _ in range(2000)
    ]
    df = spark.createDataFrame([(t,) for t in times], "EventTime timestamp_ntz")
    ordered = sorted(times)
    positions = [0, 1, 999, 1500, 2400, 2999]
    cache: dict = {}
    got = time_order_statistics(df, "EventTime", positions, buckets=64, histograms=cache)
    for stat in got:
        assert stat.value == ordered[stat.position]
        assert stat.rank == ordered.index(stat.value)
    again = time_order_statistics(df, "EventTime", [2000], buckets=64, histograms=cache)
    assert again[0].value == ordered[2000]
    approx = time_order_statistics(df, "EventTime", [2400], buckets=64, tolerance=30)[0]
    exact_rank = ordered.index(ordered[2400])
    assert abs(approx.rank - exact_rank) <= 30 and approx.value in set(times)
