"""Checks of the logs and deliveries on hand-made rows with known faults."""

from __future__ import annotations

import datetime as dt

import pytest

from transferwatch.operators import validation as V
from transferwatch.plans import history
from transferwatch.schema import P2P_BATCH_COLUMNS, P2P_LOG_COLUMNS, TRANS_LOG_COLUMNS

DAY = [dt.datetime(2023, 1, d) for d in range(1, 10)]


def _rows(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {kind}" for c, kind in columns.items()))


def _logs(spark):
    """Made-up logs: two missing cells in the transfers, none in the payments; 'NA' is a value."""
    p2p = _rows(spark, P2P_LOG_COLUMNS, [(1, DAY[0], 1, 2, 5.0, "NA", 0), (2, DAY[1], 1, None, float("nan"), "USD", 1), (3, DAY[2], 1, 2, 1.0, "", 0)])
    trans = _rows(spark, TRANS_LOG_COLUMNS, [(DAY[0], 1, 9, 2.0, "NA", 1), (DAY[3], 1, 9, 2.0, "US", 0)])
    return p2p, trans


def test_missing_cells_of_both_logs_are_counted(spark, tmp_path):
    p2p, trans = _logs(spark)
    audit = {(r.table_name, r.column_name): r for r in V.null_audit(spark, {"p2p_log": p2p, "trans_log": trans}).collect()}
    assert {k: r.missing for k, r in audit.items() if r.missing} == {("p2p_log", "RecipientID"): 1, ("p2p_log", "Amount"): 1}
    assert {(r.table_name, r.rows, r.table_ok) for r in audit.values()} == {("p2p_log", 3, False), ("trans_log", 2, True)}
    report = {r.log: tuple(r)[1:] for r in V.training_input_report(p2p, trans).collect()}
    assert report == {"p2p_log": (3, 2, True, False), "trans_log": (2, 0, None, True)}
    with pytest.raises(V.ValidationError):
        V.require_training_inputs(V.training_input_report(p2p, trans))
    V.require_training_inputs(V.training_input_report(p2p.filter("row_idx != 2"), trans))
    assert V.training_input_report(p2p.drop("IsFraud"), trans).filter("log = 'p2p_log' and not has_label and not ok").count() == 1
    trans.write.parquet(f"{tmp_path}/trans_log.parquet")
    payments = history.scan_trans_log_job(spark, str(tmp_path))
    assert {f.name: f.dataType.simpleString() for f in payments.schema} == TRANS_LOG_COLUMNS and payments.count() == 2


def _deliveries(spark):
    """Made-up rows: 1 is sound; 2 has two missing cells and a bad time; 3 lacks a time; 4 says NA."""
    return _rows(spark, P2P_BATCH_COLUMNS, [
        (1, 1, "2023-01-06 00:00:00", 1, 2, 5.0, "USD", None), (1, 2, "2023-01-05 00:00:00", 1, 2, 5.0, "USD", "x"),
        (2, 1, "05.01.2023", 1, None, float("nan"), "USD", "x"), (2, 2, "2023-01-03 00:00:00", 1, 2, 5.0, "USD", "x"),
        (3, 1, None, 1, 2, 5.0, "USD", "x"), (4, 1, "2023-01-04 00:00:00", 1, 2, 5.0, "NA", "x"),
    ])


def test_faults_of_deliveries_are_counted(spark):
    report = {r.batch_id: tuple(r)[1:] for r in V.batch_report(_deliveries(spark)).collect()}
    assert report == {1: (2, 0, 0, DAY[4], "accepted"), 2: (2, 2, 1, DAY[2], "rejected"), 3: (1, 1, 0, None, "rejected"), 4: (1, 0, 0, DAY[3], "accepted")}


def test_history_must_end_before_a_delivery(spark):
    p2p, trans = _logs(spark)
    found = V.leakage_report(_deliveries(spark), p2p, trans)
    assert {r.batch_id: tuple(r)[1:] for r in found.collect()} == {
        1: (DAY[4], DAY[2], DAY[3], True), 2: (DAY[2], DAY[2], DAY[3], False), 3: (None, DAY[2], DAY[3], None), 4: (DAY[3], DAY[2], DAY[3], False),
    }
    with pytest.raises(V.ValidationError):
        V.require_no_leakage(found)
    V.require_no_leakage(found.filter("batch_id in (1, 3)"))
