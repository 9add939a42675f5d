"""Stored feature tables and model bundles.

Nothing is ever overwritten in place.  Each write goes to a new folder and is
published by a small manifest written last; readers follow the newest
manifest, so a reader never sees half a table and a rerun replaces what readers
see without deleting what an earlier run wrote.

A model bundle holds the fitted trees, the category statistics they were
trained with and the alert threshold, in one folder whose manifest carries the
threshold: a model and its threshold cannot go stale apart.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.operators.boosting import BoostedTrees
from transferwatch.operators.model import CategoryEncoding, model_inputs
from transferwatch.schema import TARGET_COLUMN
from transferwatch.sources.workspace import new_run_id


class MissingArtifactError(FileNotFoundError):
    """A stored table, model or threshold is absent or incomplete."""


def write_records(spark: SparkSession, path: str, records: list[dict]) -> None:
    """Append small JSON records as one new file: an atomic publish of a few facts."""
    rows = [(json.dumps(r, sort_keys=True),) for r in records]
    spark.createDataFrame(rows, "record string").coalesce(1).write.mode("append").text(path)


def _write_record(spark: SparkSession, path: str, record: dict) -> None:
    write_records(spark, path, [record])


def read_records(spark: SparkSession, path: str) -> list[dict]:
    """All records appended at ``path``; none when nothing was written yet."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # no record written yet
            return []
        raise
    return [json.loads(r[0]) for r in rows if r[0]]


# ---------------------------------------------------------------- feature tables


def save_feature_table(spark: SparkSession, features: DataFrame, table_dir: str) -> str:
    """Write a feature table (which must carry ``__target__``) partitioned by split.

    Returns the folder written.  The table becomes what ``load_feature_table``
    returns only after its manifest record is appended.
    """
    if TARGET_COLUMN not in features.columns:
        raise MissingArtifactError(f"a feature table must carry its label in {TARGET_COLUMN}")
    run = new_run_id()
    data_path = f"{table_dir}/data/{run}"
    partition = ["split"] if "split" in features.columns else []
    features.write.mode("errorifexists").partitionBy(*partition).parquet(data_path)
    _write_record(
        spark,
        f"{table_dir}/manifest",
        {"path": data_path, "columns": features.columns, "written_at": _dt.datetime.now(_dt.timezone.utc).isoformat()},
    )
    return data_path


def load_feature_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest published feature table, columns in their written order.

    A table without ``__target__`` is refused.
    """
    records = read_records(spark, f"{table_dir}/manifest")
    if not records:
        raise MissingArtifactError(f"no feature table published at {table_dir}")
    latest = max(records, key=lambda r: r["written_at"])
    return read_feature_data(spark, latest["path"], latest["columns"])


def read_feature_data(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read stored features at ``path``; refuse them without ``__target__``."""
    df = spark.read.parquet(path)
    if TARGET_COLUMN not in df.columns:
        raise MissingArtifactError(f"stored features at {path} have no {TARGET_COLUMN} column")
    return df.select(*columns) if columns else df


# ---------------------------------------------------------------- model bundles


def save_bundle(
    spark: SparkSession,
    bundle_root: str,
    model: BoostedTrees,
    encoding: CategoryEncoding,
    threshold: float,
    info: dict | None = None,
) -> str:
    """Save model, category statistics and threshold as one bundle folder; returns its path."""
    if threshold is None:
        raise MissingArtifactError("a bundle needs a threshold")
    path = f"{bundle_root}/{new_run_id()}"
    model.table(spark).write.mode("errorifexists").parquet(f"{path}/model")
    for column, table in encoding.tables.items():
        table.write.mode("errorifexists").parquet(f"{path}/encoding/{column}")
    manifest = {
        "threshold": float(threshold),
        "prior": encoding.prior,
        "prior_weight": encoding.weight,
        "encoded_columns": list(encoding.tables),
        "inputs": model.inputs,
        "saved_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        **(info or {}),
    }
    _write_record(spark, f"{path}/manifest", manifest)
    return path


@dataclass
class Bundle:
    """A loaded model bundle."""

    path: str
    model: BoostedTrees
    encoding: CategoryEncoding
    threshold: float
    manifest: dict

    @property
    def extra_features(self) -> list[str]:
        """Columns that the model reads beside the standard features."""
        return [c for c in self.model.inputs if c not in model_inputs([])]


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a bundle; a missing model, manifest or threshold is an error."""
    records = read_records(spark, f"{path}/manifest")
    if not records:
        raise MissingArtifactError(f"no bundle manifest at {path}")
    manifest = records[-1]
    if manifest.get("threshold") is None:
        raise MissingArtifactError(f"bundle at {path} has no threshold")
    try:
        model = BoostedTrees.of_table(spark.read.parquet(f"{path}/model"), manifest["inputs"])
    except Exception as exc:
        raise MissingArtifactError(f"bundle at {path} has no readable model: {exc}") from exc
    tables = {c: spark.read.parquet(f"{path}/encoding/{c}") for c in manifest["encoded_columns"]}
    encoding = CategoryEncoding(manifest["prior"], manifest["prior_weight"], tables)
    return Bundle(path, model, encoding, float(manifest["threshold"]), manifest)


def register_bundle(spark: SparkSession, registry: str, key: str, path: str) -> None:
    """Record that the bundle at ``path`` was trained for inputs and settings ``key``."""
    _write_record(spark, registry, {"key": key, "path": path, "registered_at": _dt.datetime.now(_dt.timezone.utc).isoformat()})


def find_bundle(spark: SparkSession, registry: str, key: str | None = None) -> str | None:
    """The newest bundle registered (for ``key``, if given), or None."""
    hits = [r for r in read_records(spark, registry) if key in (None, r["key"])]
    return max(hits, key=lambda r: r["registered_at"])["path"] if hits else None


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A fingerprint of the input files: their names, sizes and modification times.

    Read from file metadata only (the binary-file source reads no content when
    the content column is not selected), aggregated in one small job per path;
    rewriting or appending any input file changes it.
    """
    parts = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        row = files.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
        ).first()
        parts.append(f"{row['n']}:{row['h']}")
    return "-".join(parts)
