"""Stored totals of both logs by account and calendar month, from which deliveries get their features.

A delivery sees the history before its own earliest transfer.  With stored totals it needs the months
before that instant as one row for each of its accounts and month, and single rows only of the month
that the instant lies in, not both whole logs.

Rows may be added at any time and in any order.  Counts and moments of added rows merge with those
stored.  The number of distinct counterparts doesn't, so the store keeps the first transfer of every
pair as a step of +1 at its time; when an earlier one arrives late, it adds -1 at the old time and +1 at
the new one.  The steps before an instant always add up to the distinct counterparts until then.

Every addition goes to new folders and is published by one small record.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferwatch.functions.columns import month_start, ntz_literal
from transferwatch.operators.asof import moment_states, profile_at, with_segment
from transferwatch.operators.batch_features import attach_profiles, successes
from transferwatch.sources.store import MissingArtifactError, read_records, write_records
from transferwatch.sources.workspace import new_run_id

# Accounts of this many delivered rows are sent to the stored totals; those of more rows are joined by a shuffle of both.
FEW_ROWS = 500_000

ROWS = {
    "p2p": ["EventTime", "UserID", "RecipientID", "Amount"],
    "trans": ["EventTime", "UserID", "MerchantID", "Amount", "Country", "TransactionSuccessful"],
}
# Pairs whose first row counts as a step: name -> (log, the pair's columns).
PAIRS = {
    "recipients": ("p2p", ["UserID", "RecipientID"]),
    "merchants": ("trans", ["UserID", "MerchantID"]),
    "countries": ("trans", ["UserID", "Country"]),
}


@dataclass(frozen=True)
class Profile:
    """One kind of profile: its log and keys, whether amounts count, and its distinct counts by pair."""

    log: str
    keys: list[str]
    moments: bool
    distinct: dict[str, str]  # d_<name> -> pair in PAIRS

    def sums(self) -> dict[str, Column]:
        return {"ok": successes()} if self.log == "trans" else {}


PROFILES = {
    "sender": Profile("p2p", ["UserID"], True, {"r": "recipients"}),
    "recipient": Profile("p2p", ["RecipientID"], True, {"s": "recipients"}),
    "payer": Profile("trans", ["UserID"], True, {"m": "merchants", "c": "countries"}),
    "pairs": Profile("p2p", ["UserID", "RecipientID"], False, {}),
}


class HistoryTotals:
    """The stored totals under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _published(self) -> list[dict]:
        """One record for each addition, oldest first."""
        return sorted(read_records(self.spark, f"{self.path}/published"), key=lambda r: r["number"])

    def _write(self, df: DataFrame, table: str, run: str) -> dict:
        """Write one table of an addition and return its schema, which an empty table wouldn't tell."""
        df.write.partitionBy("month").parquet(f"{self.path}/{table}/run={run}")
        return df.schema.jsonValue()

    def _read(self, table: str, records: list[dict]) -> DataFrame:
        parts = [
            self.spark.read.schema(T.StructType.fromJson(r["tables"][table])).parquet(f"{self.path}/{table}/run={r['run']}")
            for r in records
        ]
        return reduce(DataFrame.unionByName, parts)

    def add(self, p2p: DataFrame, trans: DataFrame) -> None:
        """Add rows of both logs (either may be empty); they count once for each time they are added."""
        run, earlier, tables = new_run_id(), self._published(), {}
        added = [{"run": run, "tables": tables}]
        logs = {"p2p": p2p, "trans": trans}
        for log, columns in ROWS.items():
            rows = logs[log].select(month_start("EventTime").cast("date").alias("month"), *columns)
            tables[log] = self._write(rows, log, run)
        rows = {log: self._read(log, added) for log in ROWS}

        for name, (log, pair) in PAIRS.items():
            first = rows[log].groupBy(*pair).agg(F.min("EventTime").alias("new"))
            old = None
            if earlier:
                steps = self._read(name, earlier).groupBy(*pair, "EventTime").agg(F.sum("step").alias("step"))
                old = steps.filter("step > 0").select(*pair, F.col("EventTime").alias("old"))
            moved = first.join(old, pair, "left") if old is not None else first.withColumn("old", F.lit(None).cast("timestamp_ntz"))
            moved = moved.filter("old is null or new < old")
            steps = F.array(F.struct(F.col("new").alias("EventTime"), F.lit(1).alias("step")), F.struct(F.col("old").alias("EventTime"), F.lit(-1).alias("step")))
            steps = moved.select(*pair, F.inline(steps)).filter("EventTime is not null")
            tables[name] = self._write(steps.withColumn("month", month_start("EventTime").cast("date")), name, run)

        for name, profile in PROFILES.items():
            keys = [*profile.keys, "month"]
            totals = moment_states(rows[profile.log], keys, "Amount" if profile.moments else None, profile.sums())
            for short, pair in profile.distinct.items():
                steps = self._read(pair, added).groupBy(*keys).agg(F.sum("step").alias(f"d_{short}"))
                totals = totals.join(steps, keys, "full")  # a correction may lie in a month without new rows
            tables[f"{name}_totals"] = self._write(totals, f"{name}_totals", run)

        start = {log: rows[log].agg(F.min("EventTime").cast("string")).first()[0] for log in ROWS}
        record = {"run": run, "number": len(earlier), "start": start, "tables": tables}
        write_records(self.spark, f"{self.path}/published", [record])

    def start(self) -> _dt.datetime | None:
        """The first instant at which both logs have begun; None while one of them has no rows."""
        starts = [[r["start"][log] for r in self._published() if r["start"][log]] for log in ROWS]
        return max(_dt.datetime.fromisoformat(min(times)) for times in starts) if all(starts) else None

    def features(self, rows: DataFrame, cutoffs: list[_dt.datetime], keep: list[str]) -> DataFrame:
        """The 30 features of rows that carry ``cutoff``, one of ``cutoffs`` (sorted), as ``batch_features`` gives them."""
        records = self._published()
        if not records:
            raise MissingArtifactError(f"no history was added at {self.path}")
        months = sorted({c.date().replace(day=1) for c in cutoffs})
        rows = with_segment(rows, cutoffs, "cutoff", "_rank").withColumn("_month", month_start("cutoff").cast("date"))
        few = rows.count() <= FEW_ROWS

        def recent(table: str) -> DataFrame:
            """Rows of the cutoffs' own months, by the number of cutoffs before them."""
            found = self._read(table, records).filter(F.col("month").isin(months)).filter(F.col("EventTime") < ntz_literal(cutoffs[-1]))
            return with_segment(found, cutoffs).withColumnRenamed("month", "_month")

        profiles = {}
        for name, profile in PROFILES.items():
            keys = [*profile.keys, "_month"]
            requests = rows.select(*keys, "_rank").distinct()
            asked = rows.select(*keys).distinct()
            asked = F.broadcast(asked) if few else asked  # so that the history isn't shuffled for every few deliveries
            # Whole months count for every cutoff of a later month.
            totals = self._read(f"{name}_totals", records).filter(F.col("month") < F.lit(months[-1]))
            totals = totals.join(asked, profile.keys).filter("_month > month").drop("month")
            value = "Amount" if profile.moments else None
            partial = moment_states(recent(profile.log).join(asked, keys, "left_semi"), [*keys, "_seg"], value, profile.sums())
            states = [totals.withColumn("_seg", F.lit(0)), partial]
            for short, pair in profile.distinct.items():
                steps = recent(pair).join(asked, keys, "left_semi")
                states.append(steps.groupBy(*keys, "_seg").agg(F.sum("step").alias(f"d_{short}")))
            found = profile_at(states, requests, keys, profile.moments, list(profile.distinct), list(profile.sums()))
            profiles[name] = found.drop("_month")
        return attach_profiles(rows, *profiles.values(), keep)
