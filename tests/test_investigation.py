"""The fraud trail against a brute-force search, and case files against SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_rows
from transferwatch.operators.trail import fraud_trail
from transferwatch.plans import investigation
from transferwatch.sources.tables import load_p2p_log

LOG = "row_idx bigint, EventTime timestamp_ntz, UserID bigint, RecipientID bigint, Amount double, Currency string, IsFraud int"


def brute_force_hops(rows, window):
    """Hops of each row by a search that starts at all frauds; rows are tuples of ``LOG``."""
    sent = {}
    for i, r in enumerate(rows):
        sent.setdefault(r[2], []).append(i)
    hops = {i: 0 for i, r in enumerate(rows) if r[6] == 1}
    edge = list(hops)
    while edge:
        following = []
        for i in edge:
            for j in sent.get(rows[i][3], ()):
                if j not in hops and dt.timedelta(0) < rows[j][1] - rows[i][1] <= window:
                    hops[j] = hops[i] + 1
                    following.append(j)
        edge = following
    return [(*rows[i][:6], h) for i, h in hops.items()]


@pytest.mark.parametrize("hours", [10, 24, 60])
def test_trail_equals_a_search(spark, hours):
    draw, start = random.Random(hours), dt.datetime(2023, 3, 10)
    rows = [
        (i, start + dt.timedelta(minutes=30 * draw.randrange(400)), draw.randrange(40), draw.randrange(40), 1.0, "USD", int(draw.random() < 0.03))
        for i in range(400)
    ]
    rows += rows[:5] + [(900, start, None, 3, 1.0, "USD", 0), (901, start, 7, 7, 1.0, "USD", None)]
    window = dt.timedelta(hours=hours)
    expected = brute_force_hops(rows, window)
    assert max(r[-1] for r in expected) > 1
    trail = fraud_trail(spark.createDataFrame(rows, LOG), window)
    assert_same_rows(trail.drop("IsFraud"), [c for c in trail.columns if c != "IsFraud"], expected)


def test_no_fraud_leaves_no_trail(spark, sf001):
    assert fraud_trail(load_p2p_log(spark, sf001).withColumn("IsFraud", F.lit(0))).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trail_of_the_whole_log(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = [tuple(r) for r in load_p2p_log(spark, tables).collect()]
    trail = investigation.trace_fraud_money_job(spark, tables)
    assert_same_rows(trail, trail.columns, brute_force_hops(rows, dt.timedelta(days=7)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_case_files_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    cols, rows = duckdb_rows(tables, investigation.ALERT_CASE_FILES_SQL)
    assert_same_rows(investigation.alert_case_files_job(spark, tables), cols, rows)


def test_case_files_read_the_log_for_alerted_accounts_only(spark, sf001):
    files = investigation.alert_case_files_job(spark, sf001).inputFiles()
    assert files and not any("p2p_log" in f for f in files)  # what is grouped and sorted was cut down before
