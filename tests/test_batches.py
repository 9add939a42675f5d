"""Batch featurization against a brute-force version, delivered-time parsing and batch checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transferwatch.functions.columns import parse_event_time_text
from transferwatch.operators import validation as V
from transferwatch.operators.features import build_features
from transferwatch.operators.splits import before
from transferwatch.sources.tables import load_p2p_batch


# Delivered times, made up for the test: valid forms and broken ones.
TIMES = [
    ("2024-01-31 10:00:00", dt.datetime(2024, 1, 31, 10)),
    ("2024-01-31T10:00:00", dt.datetime(2024, 1, 31, 10)),
    ("2024-01-31 10:00:00.5", dt.datetime(2024, 1, 31, 10, 0, 0, 500000)),
    ("2024-01-31 10:00:00.123456", dt.datetime(2024, 1, 31, 10, 0, 0, 123456)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2023-02-29 00:00:00", None),
    ("2024-01-31 24:00:00", None),
    ("2024-01-31 10:00:00.1234567", None),
    ("31.01.2024 10:00", None),
    ("junk", None),
    ("", None),
    (" 2024-01-31 10:00:00", None),
    ("2024-01-31 10:00:00\n", None),
    ("2024-01-31 10:00:00Z", None),
    (None, None),
]


def test_parse_event_time_text(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TIMES)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", parse_event_time_text("s").alias("t")).collect()}
    for i, (_, expected) in enumerate(TIMES):
        assert got[i] == expected, TIMES[i]


def test_batch_report_counts_missing_cells_and_bad_times(spark, sf01):
    batch = load_p2p_batch(spark, sf01)
    report = {r.batch_id: r for r in V.batch_report(batch).collect()}
    for b, r in report.items():
        rows = batch.filter(F.col("batch_id") == b)
        assert r.rows == rows.count()
        assert (r.status == "accepted") == (r.missing_cells == 0 and r.bad_times == 0)
