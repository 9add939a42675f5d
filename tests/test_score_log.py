"""Monthly evaluation of the score log and sketched sender profiles, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from transferwatch.operators.profiles import approx_sender_profile
from transferwatch.plans import history, monitoring
from transferwatch.sources.tables import load_p2p_log, load_scored_transfers


def _counts(rows, threshold):
    """(true alerts, false alerts, misses, true negatives) of (score, is fraud) pairs."""
    tp = sum(f and s >= threshold for s, f in rows)
    fp = sum(not f and s >= threshold for s, f in rows)
    fraud = sum(f for _, f in rows)
    return tp, fp, fraud - tp, len(rows) - fraud - fp


def _best_threshold(rows, min_recall=0.7):
    """The score with the highest precision, the lower of equals, that still catches ``min_recall`` of the fraud."""
    found = []
    for t in {s for s, _ in rows}:
        tp, fp, fn, _ = _counts(rows, t)
        if tp and tp / (tp + fn) >= min_recall:
            found.append((-tp / (tp + fp), t))
    return min(found)[1] if found else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_month_is_judged_by_the_threshold_of_the_month_before(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    months = defaultdict(list)
    for r in load_scored_transfers(spark, tables).collect():
        if r.fraud_score is not None and not math.isnan(r.fraud_score) and r.IsFraud is not None:
            months[r.model_version, r.EventTime.year, r.EventTime.month].append((r.fraud_score, r.IsFraud == 1))
    expected = {}
    for version in {v for v, _, _ in months}:
        threshold, rows = _best_threshold(months[version, 2023, 11]), months[version, 2023, 12]
        if threshold is not None and rows:
            expected[version] = (threshold, *_counts(rows, threshold))
    found = {r.model_version: r for r in monitoring.score_log_evaluation_job(spark, tables).collect()}
    assert {v: (r.threshold, r.TP, r.FP, r.FN, r.TN) for v, r in found.items()} == expected
    for version, r in found.items():
        rows = months[version, 2023, 12]
        fraud, sound = [s for s, f in rows if f], [s for s, f in rows if not f]
        if fraud and sound:
            pairs = sum((a > b) + (a == b) / 2 for a in fraud for b in sound)
            assert r.roc_auc == pytest.approx(pairs / len(fraud) / len(sound))
        assert (r.support_0, r.support_1) == (len(sound), len(fraud))
        assert r.precision_1 == pytest.approx(r.TP / max(1, r.TP + r.FP))


def test_sketched_recipients_are_close_to_the_exact_count(spark, sf01):
    as_of = dt.datetime(2023, 12, 1)
    recipients, amounts = defaultdict(set), defaultdict(list)
    for r in load_p2p_log(spark, sf01).filter("EventTime < timestamp_ntz'2023-12-01'").collect():
        recipients[r.UserID].add(r.RecipientID)
        amounts[r.UserID].append(r.Amount)
    found = {r.UserID: r for r in history.approx_sender_profile_job(spark, sf01, as_of).collect()}
    assert found.keys() == recipients.keys()
    off = [abs(r.sender_unique_recipients_approx / len(recipients[u]) - 1) for u, r in found.items()]
    assert max(off) <= 0.15 and sum(x <= 0.05 for x in off) >= 0.99 * len(off)
    assert all(r.sender_p2p_count == len(amounts[u]) for u, r in found.items())
    assert min(r.sender_unique_recipients_approx for r in found.values()) >= 1


def test_sketched_recipients_of_busy_senders(spark):
    sizes = [1, 300, 5_000, 100_000]
    rows = spark.range(max(sizes)).selectExpr("id AS RecipientID", "1.0D AS Amount", f"explode(array({', '.join(map(str, sizes))})) AS UserID")
    rows = rows.filter("RecipientID < UserID")
    found = {r.UserID: r.sender_unique_recipients_approx for r in approx_sender_profile(rows.unionAll(rows)).collect()}
    assert found == {n: pytest.approx(n, rel=0.05) for n in sizes}
