"""Reading the input tables with their declared schemas, binding columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.schema import (
    P2P_BATCH_COLUMNS,
    P2P_LOG_COLUMNS,
    SCORED_TRANSFERS_COLUMNS,
    TRANS_LOG_COLUMNS,
)
from transferwatch.sources.exports import CSV_READ_OPTIONS


class SourceError(ValueError):
    """A source is missing, empty or lacks a required column."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a Parquet folder/file or a CSV with a header.

    CSV columns are read as text and cast afterwards by name, because a CSV
    schema given up front binds by position.
    """
    reader = spark.read
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    try:
        return reader.format(fmt).load(path)
    except Exception as exc:  # missing path, unreadable footer, ...
        raise SourceError(f"cannot read source {path}: {exc}") from exc


def bind_columns(
    df: DataFrame, declared: dict[str, str], source: str, required: list[str] | None = None
) -> DataFrame:
    """Select the declared columns by name, cast to their declared types, keep extras.

    Declared columns come first in declared order; any other column passes
    through unchanged after them.  A missing required column is an error.
    A boolean cast to int reads true as 1 and false as 0.
    """
    required = list(declared) if required is None else required
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise SourceError(f"{source} lacks required column(s): {', '.join(missing)}")
    typed = []
    for name, kind in declared.items():
        if name in df.columns:
            typed.append(F.col(name).cast(kind).alias(name))
        else:
            typed.append(F.lit(None).cast(kind).alias(name))
    extras = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*typed, *extras)


def require_rows(df: DataFrame, source: str) -> DataFrame:
    """Fail when the source holds no rows (a one-row probe, not a count)."""
    if df.isEmpty():
        raise SourceError(f"{source} is empty")
    return df


def scan_p2p_log(spark: SparkSession, path: str, fmt: str = "parquet", check_rows: bool = True) -> DataFrame:
    """The labelled transfer log with its declared column types."""
    df = read_source(spark, path, fmt)
    if fmt == "csv" and "row_idx" not in df.columns:
        df = df.withColumnRenamed("_c0", "row_idx")  # exports leave the name of their index column empty
    df = bind_columns(df, P2P_LOG_COLUMNS, "p2p_log")
    return require_rows(df, "p2p_log") if check_rows else df


def scan_trans_log(spark: SparkSession, path: str, fmt: str = "parquet", check_rows: bool = True) -> DataFrame:
    """The merchant payment log with its declared column types."""
    df = bind_columns(read_source(spark, path, fmt), TRANS_LOG_COLUMNS, "trans_log")
    return require_rows(df, "trans_log") if check_rows else df


def scan_p2p_batch(spark: SparkSession, path: str, fmt: str = "parquet", check_rows: bool = True) -> DataFrame:
    """Delivered inference batches as delivered: raw EventTime text, nulls and extras kept."""
    df = bind_columns(read_source(spark, path, fmt), P2P_BATCH_COLUMNS, "p2p_batch")
    return require_rows(df, "p2p_batch") if check_rows else df


def scan_scored_transfers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The production score log."""
    return bind_columns(read_source(spark, path, fmt), SCORED_TRANSFERS_COLUMNS, "scored_transfers")


def load_p2p_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_p2p_log(spark, table_path(tables_dir, "p2p_log"), check_rows=False)


def load_trans_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_trans_log(spark, table_path(tables_dir, "trans_log"), check_rows=False)


def load_p2p_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_p2p_batch(spark, table_path(tables_dir, "p2p_batch"), check_rows=False)


def load_scored_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_scored_transfers(spark, table_path(tables_dir, "scored_transfers"))
