"""Input-quality jobs: missing cells in every input table and the training-input gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transferwatch.operators import validation as V
from transferwatch.sources.tables import read_source, table_path, bind_columns
from transferwatch.schema import P2P_BATCH_COLUMNS, P2P_LOG_COLUMNS, SCORED_TRANSFERS_COLUMNS, TRANS_LOG_COLUMNS

INPUT_TABLES = {
    "p2p_log": P2P_LOG_COLUMNS,
    "trans_log": TRANS_LOG_COLUMNS,
    "p2p_batch": P2P_BATCH_COLUMNS,
    "scored_transfers": SCORED_TRANSFERS_COLUMNS,
}


def null_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per column of the four input tables, columns as stored, and table usability."""
    tables = {name: read_source(spark, table_path(tables_dir, name)) for name in INPUT_TABLES}
    return V.null_audit(spark, tables)


def validate_training_inputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per training log: rows, missing cells, label present, ok; raises when either fails.

    Columns are bound by name; a missing table is an error, not a row.
    """
    p2p_raw = read_source(spark, table_path(tables_dir, "p2p_log"))
    required = [c for c in P2P_LOG_COLUMNS if c != "IsFraud"]
    p2p = bind_columns(p2p_raw, {c: t for c, t in P2P_LOG_COLUMNS.items() if c in p2p_raw.columns}, "p2p_log", required)
    trans = bind_columns(read_source(spark, table_path(tables_dir, "trans_log")), TRANS_LOG_COLUMNS, "trans_log")
    report = V.training_input_report(p2p, trans)
    V.require_training_inputs(report)
    return report
