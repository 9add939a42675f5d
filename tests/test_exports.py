"""Exports read back unchanged: predictions as CSV, reports as nested JSON."""

from __future__ import annotations

import datetime as dt

from tests.helpers import assert_same_rows
from transferwatch.operators import metrics as M
from transferwatch.plans import monitoring
from transferwatch.sources.exports import metrics_report_roundtrip, predictions_csv_roundtrip
from transferwatch.sources.tables import load_scored_transfers
from transferwatch.sources.workspace import new_run_id, workspace_path


def test_predictions_csv_reads_back_exactly(spark, sf01):
    got = monitoring.export_predictions_csv_job(spark, sf01)
    src = load_scored_transfers(spark, sf01)
    cols = ["score_id", "model_version", "EventTime", "UserID", "RecipientID", "Amount", "Currency", "fraud_score"]
    assert_same_rows(got, cols, [tuple(r) for r in src.select(*cols).collect()], rel=0.0, abs_tol=0.0)


def test_awkward_text_survives_the_csv(spark):
    # Made-up memo texts for the test: separators, quotes, line breaks, spaces, emoji, Cyrillic.
    rows = [
        (1, "a,b", dt.datetime(2024, 1, 1, 0, 0, 0, 1), 0.1),
        (2, 'say "hi"', dt.datetime(2024, 1, 2, 12, 30), 1e-17),
        (3, "line one\nline two", dt.datetime(2024, 1, 3), 123456789.123),
        (4, "  padded  ", dt.datetime(2024, 1, 4), None),
        (5, "", dt.datetime(2024, 1, 5), 0.30000000000000004),
        (6, None, dt.datetime(2024, 1, 6), 2.5),
        (7, "спасибо 🎁", dt.datetime(2024, 1, 7), -0.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, memo string, EventTime timestamp_ntz, x double")
    back = predictions_csv_roundtrip(spark, df, workspace_path(spark, "test_exports", new_run_id()))
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_metrics_json_reads_back_flat(spark, sf01):
    report = M.evaluation_report(M.evaluation_rows(load_scored_transfers(spark, sf01)), ["model_version"], 0.5)
    back = metrics_report_roundtrip(spark, report, workspace_path(spark, "test_exports", new_run_id()), ["model_version"])
    assert_same_rows(back, report.columns, [tuple(r) for r in report.collect()], rel=0.0, abs_tol=0.0)
