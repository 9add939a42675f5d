"""Where the money of confirmed frauds went, transfer by transfer.

A transfer is on the trail if it is a fraud, or if its sender received another
trail transfer strictly earlier and at most ``window`` before.  Time is divided
into spans as long as the window.  An account then passes money on in a span

* after the first arrival in the same span, or
* up to one window after the last arrival in the span before.

Two instants for each account and span therefore stand for all its arrivals, so a
hop is an equi-join, and the busiest account costs no more than its rows.  Moves are
stored in buckets of account and span, so no hop shuffles them: only openings travel.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferwatch.functions.columns import epoch_micros
from transferwatch.operators.joins import join_profile
from transferwatch.sources.workspace import new_run_id, workspace_path

WINDOW = _dt.timedelta(days=7)
OPENINGS = "account long, span long, after long, until long"


def _openings(arrivals: DataFrame, width: int) -> DataFrame:
    """Per account and span: what it sends later than ``after``, or no later than ``until``, is on the trail."""
    none = F.lit(None).cast("long")
    own = F.struct(F.col("span"), F.col("at").alias("after"), none.alias("until"))
    following = F.struct((F.col("span") + 1).alias("span"), none.alias("after"), (F.col("at") + width).alias("until"))
    spans = arrivals.select(F.col("recipient").alias("account"), F.inline(F.array(own, following)))
    return spans.groupBy("account", "span").agg(F.min("after").alias("after"), F.max("until").alias("until"))


def fraud_trail(transfers: DataFrame, window: _dt.timedelta = WINDOW) -> DataFrame:
    """The rows of ``transfers`` on the trail, with ``hops`` from the nearest fraud (0 for a fraud itself).

    There is one round for each hop.  It ends when no account can pass money on earlier or later than was known.
    """
    width = window // _dt.timedelta(microseconds=1)
    at = epoch_micros("EventTime")
    spark, run = transfers.sparkSession, new_run_id()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    moves = transfers.select(
        F.col("UserID").alias("account"), F.col("RecipientID").alias("recipient"), at.alias("at"),
        F.floor(at / width).alias("span"), (F.col("IsFraud") == 1).alias("fraud"),
    )
    table = f"trail_moves_{run}"
    moves.repartition(buckets, "account", "span").write.bucketBy(buckets, "account", "span").sortBy("account", "span").option(
        "path", workspace_path(spark, "trail", "moves", run)
    ).saveAsTable(table)
    moves = spark.table(table)
    folder = workspace_path(spark, "trail", "openings", run)
    found, hops = _openings(moves.filter("fraud"), width), 1
    while True:
        found.write.parquet(f"{folder}/hops={hops}")
        known = moves.sparkSession.read.schema(f"{OPENINGS}, hops int").parquet(folder)
        newest = known.filter(F.col("hops") == hops).drop("hops")
        earliest, latest = newest.agg(F.min("span"), F.max("span")).first()
        if earliest is None:
            break
        reached = moves.filter(F.col("span").between(earliest, latest))
        passed = reached.join(newest, ["account", "span"]).filter("at > after or at <= until")
        before = known.groupBy("account", "span").agg(F.min("after").alias("first"), F.max("until").alias("last"))
        wider = "coalesce(after < first, after is not null) or coalesce(until > last, until is not null)"
        found = _openings(passed, width).join(before, ["account", "span"], "left").filter(wider).drop("first", "last")
        hops += 1
    spark.sql(f"DROP TABLE {table}")  # an external table: its files stay in the workspace

    openings = known.groupBy("account", "span").agg(F.collect_list(F.struct("hops", "after", "until")).alias("openings"))
    openings = openings.select(F.col("account").alias("UserID"), F.col("span").alias("_span"), "openings")
    rows = join_profile(transfers.withColumn("_at", at).withColumn("_span", F.floor(F.col("_at") / width)), openings, ["UserID", "_span"])
    nearest = F.expr("array_min(transform(filter(openings, o -> _at > o.after or _at <= o.until), o -> o.hops))")
    hops_of = F.when(F.col("IsFraud") == 1, 0).otherwise(nearest).cast("int")
    return rows.withColumn("hops", hops_of).filter("hops is not null").select(*transfers.columns, "hops")

