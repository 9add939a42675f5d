"""An idempotent sink for Structured Streaming micro-batches.

``foreachBatch`` may run a micro-batch again after a failure (the epoch was
processed but its commit was not recorded).  Each micro-batch's rows are
written to a new folder and only then published by an append-only record
``{epoch, path, snapshot}``.  Readers take one published folder per epoch, so a
repeated epoch is never counted twice and a half-written folder is never read.

An aggregation in update mode publishes only the keys that changed.  Every
``snapshot_every`` epochs the newest row of each key is published too, so readers
need that snapshot and the few epochs after it, not every update since the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.sources.store import read_records, write_records
from transferwatch.sources.workspace import new_run_id


class EpochSink:
    """``foreachBatch`` target that publishes each micro-batch exactly once.

    ``keys`` are the grouping columns of an update-mode aggregation; without them
    every published row stays.
    """

    def __init__(self, spark: SparkSession, out_dir: str, keys: list[str] | None = None, snapshot_every: int = 32):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.keys = keys
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self._publish(batch, epoch_id, snapshot=False)
        if self.keys and (epoch_id + 1) % self.snapshot_every == 0:
            self._publish(self.latest(), epoch_id, snapshot=True)

    def _publish(self, rows: DataFrame, epoch_id: int, snapshot: bool) -> None:
        path = f"{self.out_dir}/data/{new_run_id()}"
        rows.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.mode("errorifexists").parquet(path)
        write_records(
            self.spark, f"{self.out_dir}/published", [{"epoch": int(epoch_id), "path": path, "snapshot": snapshot}]
        )

    def published(self) -> DataFrame | None:
        """The newest snapshot and all rows published after it, with an ``_epoch`` column."""
        records = read_records(self.spark, f"{self.out_dir}/published")
        start = max((r["epoch"] for r in records if r["snapshot"]), default=-1)
        chosen: dict[int, str] = {}
        for r in records:
            if r["epoch"] > start or (r["epoch"] == start and r["snapshot"]):
                chosen[r["epoch"]] = min(chosen.get(r["epoch"], r["path"]), r["path"])
        if not chosen:
            return None
        return self.spark.read.parquet(*[chosen[e] for e in sorted(chosen)])

    def latest(self) -> DataFrame | None:
        """Each key's row from the latest epoch that emitted it."""
        rows = self.published()
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in (*self.keys, "_epoch")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_epoch").alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
