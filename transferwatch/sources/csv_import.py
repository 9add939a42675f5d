"""Import of the raw CSV logs: validated whole, then written as typed tables.

Files have a header, and columns are bound by name in any order.  The transfer log's
index column has no name and stands first.  An unquoted empty cell is missing; quoted
empty text and words like ``NA`` are values.  Texts may hold quoted line breaks, so a
file can't be split: large logs should come as a folder of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.functions.columns import parse_event_time_text
from transferwatch.operators.validation import ValidationError
from transferwatch.schema import P2P_LOG_COLUMNS, TRANS_LOG_COLUMNS
from transferwatch.sources.tables import SourceError, read_source, table_path


def _typed(name: str, kind: str) -> Column:
    """The cell as its declared type; null where it is missing, NaN or unreadable."""
    if kind == "timestamp_ntz":
        return parse_event_time_text(name)
    value = F.col(name).try_cast(kind)
    return F.when(~F.isnan(value), value) if kind == "double" else value


def read_csv_log(spark: SparkSession, path: str, declared: dict[str, str]) -> DataFrame:
    """The declared columns of a CSV log as text."""
    raw = read_source(spark, path, "csv")
    if "row_idx" in declared and "row_idx" not in raw.columns and raw.columns[0] == "_c0":
        raw = raw.withColumnRenamed("_c0", "row_idx")
    missing = [c for c in declared if c not in raw.columns]
    if missing:
        raise SourceError(f"{path} lacks column(s): {', '.join(missing)}")
    return raw.select(*declared)


def check_csv_log(raw: DataFrame, declared: dict[str, str], path: str) -> None:
    """Fail if the log has no rows or any cell is missing or unreadable."""
    faults = {c: _typed(c, kind).isNull() for c, kind in declared.items()}
    found = raw.agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(fault).alias(c) for c, fault in faults.items())).first()
    if not found["rows"]:
        raise SourceError(f"{path} has no rows")
    bad = {c: found[c] for c in declared if found[c]}
    if bad:
        raise ValidationError(f"{path} has missing or unreadable cells: {bad}")


def import_csv_logs(spark: SparkSession, transfers_csv: str, payments_csv: str, tables_dir: str) -> DataFrame:
    """Write both logs as typed tables into ``tables_dir``; if either has a fault, nothing is written.

    ``tables_dir`` must not hold these tables yet.  Returns the rows of both as read back, with the ``log`` they
    belong to and null in the columns that their log lacks.
    """
    logs = [("p2p_log", transfers_csv, P2P_LOG_COLUMNS), ("trans_log", payments_csv, TRANS_LOG_COLUMNS)]
    raw = {name: read_csv_log(spark, path, declared) for name, path, declared in logs}
    for name, path, declared in logs:
        check_csv_log(raw[name], declared, path)
    for name, _, declared in logs:
        typed = raw[name].select(*(_typed(c, kind).alias(c) for c, kind in declared.items()))
        typed.write.mode("errorifexists").parquet(table_path(tables_dir, name))
    read = [spark.read.parquet(table_path(tables_dir, name)).withColumn("log", F.lit(name)) for name, _, _ in logs]
    return read[0].unionByName(read[1], allowMissingColumns=True)
