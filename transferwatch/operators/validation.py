"""Input checks: missing cells, delivered time text, batch acceptance and leakage.

Each check returns a report DataFrame computed in one aggregate pass over the
whole table (never a sample); a thin ``require_*`` wrapper raises when the
report says the input cannot be used.  Text such as 'NA' or 'null' is a value,
never a missing cell; only nulls, and NaN in double columns, are missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferwatch.functions.columns import ntz_literal, parse_event_time_text
from transferwatch.schema import BATCH_REQUIRED_COLUMNS


class ValidationError(ValueError):
    """An input failed a check and must not be used."""


def missing_cell(df: DataFrame, column: str) -> Column:
    """True when the cell is null, or NaN in a floating-point column."""
    kind = df.schema[column].dataType
    cond = F.col(column).isNull()
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(column)
    return cond


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def null_audit(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and missing cells per column of each table, and whether the table is usable.

    One aggregate per table computes every column's count; the wide result is
    unpivoted into one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            _count_if(missing_cell(df, c)).alias(f"m{i}") for i, c in enumerate(cols)
        ]
        wide = df.agg(*aggs)
        ok = reduce(lambda a, b: a & b, [F.col(f"m{i}") == 0 for i in range(len(cols))], F.lit(True))
        stacked = wide.select(
            F.lit(name).alias("table_name"),
            "rows",
            ok.alias("table_ok"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])
            ).alias("c"),
        )
        parts.append(stacked.select("table_name", "c.column_name", "rows", "c.missing", "table_ok"))
    return reduce(DataFrame.unionByName, parts)


def training_input_report(p2p: DataFrame, trans: DataFrame) -> DataFrame:
    """One row per training log: rows, missing cells, whether it carries the label, ok."""

    def summary(name: str, df: DataFrame, label_required: bool) -> DataFrame:
        missing = reduce(lambda a, b: a + b, [_count_if(missing_cell(df, c)) for c in df.columns])
        has_label = F.lit("IsFraud" in df.columns) if label_required else F.lit(None).cast("boolean")
        row = df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells"))
        ok = (F.col("rows") > 0) & (F.col("missing_cells") == 0)
        if label_required:
            ok = ok & has_label
        return row.select(
            F.lit(name).alias("log"), "rows", "missing_cells", has_label.alias("has_label"), ok.alias("ok")
        )

    return summary("p2p_log", p2p, True).unionByName(summary("trans_log", trans, False))


def require_training_inputs(report: DataFrame) -> None:
    """Raise when either training log fails; bad rows are never dropped instead."""
    bad = [r.asDict() for r in report.filter(~F.col("ok")).take(20)]
    if bad:
        raise ValidationError(f"training inputs rejected: {bad}")


def parse_batch_times(batch: DataFrame) -> DataFrame:
    """Batch rows with the delivered text kept and the parsed ``TIMESTAMP_NTZ`` beside it."""
    return batch.withColumnRenamed("EventTime", "event_time_text").withColumn(
        "EventTime", parse_event_time_text("event_time_text")
    )


def batch_report(batch: DataFrame) -> DataFrame:
    """Per batch: rows, missing cells, unreadable times, earliest parsed time and status.

    ``missing_cells`` counts nulls in the required columns (NaN amounts
    included); ``memo`` may be null.  ``bad_times`` counts non-null texts that
    do not parse.  A batch is accepted only when both are 0, and is then scored
    whole; a rejected batch is never partly scored.
    """
    parsed = parse_batch_times(batch)
    missing = reduce(
        lambda a, b: a + b,
        [
            F.when(
                F.col("event_time_text" if c == "EventTime" else c).isNull()
                | (F.isnan(c) if c == "Amount" else F.lit(False)),
                1,
            ).otherwise(0)
            for c in BATCH_REQUIRED_COLUMNS
        ],
    )
    bad_time = F.col("event_time_text").isNotNull() & F.col("EventTime").isNull()
    report = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(missing).cast("long").alias("missing_cells"),
        _count_if(bad_time).alias("bad_times"),
        F.min("EventTime").alias("min_time"),
    )
    status = F.when((F.col("missing_cells") == 0) & (F.col("bad_times") == 0), "accepted").otherwise("rejected")
    return report.withColumn("status", status)


def leakage_report(batch: DataFrame, p2p: DataFrame, trans: DataFrame) -> DataFrame:
    """Per batch: whether both full logs end strictly before the batch's earliest parsed time.

    The two log maxima are single aggregates computed first; they enter the
    per-batch report as literals.  An empty log has no maximum and passes.
    """
    p2p_max = p2p.agg(F.max("EventTime")).first()[0]
    trans_max = trans.agg(F.max("EventTime")).first()[0]
    per_batch = parse_batch_times(batch).groupBy("batch_id").agg(F.min("EventTime").alias("batch_min"))

    def lit_ts(v) -> Column:
        return ntz_literal(v) if v is not None else F.lit(None).cast("timestamp_ntz")

    bm = F.col("batch_min")
    ok = F.when(bm.isNull(), None).otherwise(
        (F.lit(p2p_max is None) | (lit_ts(p2p_max) < bm)) & (F.lit(trans_max is None) | (lit_ts(trans_max) < bm))
    )
    return per_batch.select(
        "batch_id", "batch_min", lit_ts(p2p_max).alias("p2p_max"), lit_ts(trans_max).alias("trans_max"), ok.alias("ok")
    )


def require_no_leakage(report: DataFrame) -> None:
    """Raise before featurizing when any batch fails the leakage guard."""
    bad = [r.asDict() for r in report.filter(F.col("ok") == F.lit(False)).take(20)]
    if bad:
        raise ValidationError(f"history overlaps the batch period: {bad}")
