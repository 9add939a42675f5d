"""Features from stored monthly totals against those from the whole logs."""

from __future__ import annotations

import re
from transferwatch.sources import history_totals
from transferwatch.sources.history_totals import HistoryTotals
from transferwatch.sources.tables import load_p2p_batch, load_p2p_log, load_trans_log
from transferwatch.sources.workspace import new_run_id, workspace_path
from transferwatch.streaming.jobs import delivery_features


def test_few_deliveries_do_not_shuffle_the_history(spark, sf001, monkeypatch):
    batch, p2p, trans = load_p2p_batch(spark, sf001), load_p2p_log(spark, sf001), load_trans_log(spark, sf001)
    history = HistoryTotals(spark, workspace_path(spark, "totals_test", new_run_id()))
    history.add(p2p, trans)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the history were large
    try:
        found = {}
        for most in (history_totals.FEW_ROWS, 0):
            monkeypatch.setattr(history_totals, "FEW_ROWS", most)
            features = delivery_features(batch, history)
            plan = features._jdf.queryExecution().executedPlan().toString()
            found[most > 0] = bool(re.search(r"SortMergeJoin.*LeftSemi", plan)), sorted(features.select("batch_id", "row_idx", "sender_p2p_count", "pairs_p2p_count").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (found[True][0], found[False][0]) == (False, True) and found[True][1] == found[False][1] != []
