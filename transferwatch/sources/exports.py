"""Delivered outputs: predictions as CSV with a header, evaluation reports as nested JSON.

Each export goes to a fresh folder, so a rerun never overwrites or deletes an
earlier delivery.  The functions return the written files read back with their
declared types, which is how the round trip is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.operators.metrics import EVALUATION_COLUMNS

# CSV settings that make text and timestamps read back unchanged: RFC 4180
# quoting with doubled quotes, no trimming of spaces, microsecond timestamps.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": '""',
}

# Reading back: a quoted empty field is empty text, an unquoted empty field is
# null, and no written text is taken for null (the sentinel is a control code).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\u0001", "multiLine": "true"}


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV data set with a header line and no index column."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """Read a CSV written by ``write_csv`` as text and cast each column by name."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    missing = [c for c in schema if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks column(s): {', '.join(missing)}")
    return raw.select(
        *[
            (F.to_timestamp_ntz(F.col(c), F.lit(CSV_OPTIONS["timestampNTZFormat"])) if t == "timestamp_ntz" else F.col(c).cast(t)).alias(c)
            for c, t in schema.items()
        ]
    )


def predictions_csv_roundtrip(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV at ``path`` and return them read back with the same types."""
    schema = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    write_csv(rows, path)
    return read_csv(spark, path, schema)


def nest_report(report: DataFrame, key_cols: list[str]) -> DataFrame:
    """Evaluation report rows in the nested layout: per-class and average blocks plus scalars."""

    def block(p: str, r: str, f: str, s: Column) -> Column:
        return F.struct(
            F.col(p).alias("precision"), F.col(r).alias("recall"), F.col(f).alias("f1-score"), s.alias("support")
        )

    total = F.col("support_0") + F.col("support_1")
    return report.select(
        block("precision_0", "recall_0", "f1_0", F.col("support_0")).alias("0"),
        block("precision_1", "recall_1", "f1_1", F.col("support_1")).alias("1"),
        "accuracy",
        block("macro_precision", "macro_recall", "macro_f1", total).alias("macro avg"),
        block("weighted_precision", "weighted_recall", "weighted_f1", total).alias("weighted avg"),
        "roc_auc",
        "average_precision",
        "threshold",
        "TN",
        "FP",
        "FN",
        "TP",
        *key_cols,
    )


REPORT_JSON_SCHEMA = (
    "`0` struct<precision:double,recall:double,`f1-score`:double,support:bigint>, "
    "`1` struct<precision:double,recall:double,`f1-score`:double,support:bigint>, "
    "accuracy double, "
    "`macro avg` struct<precision:double,recall:double,`f1-score`:double,support:bigint>, "
    "`weighted avg` struct<precision:double,recall:double,`f1-score`:double,support:bigint>, "
    "roc_auc double, average_precision double, threshold double, "
    "TN bigint, FP bigint, FN bigint, TP bigint"
)


def flatten_report(nested: DataFrame, key_cols: list[str]) -> DataFrame:
    """The inverse of ``nest_report``: evaluation report columns, one row per key."""
    return nested.select(
        *key_cols,
        F.col("`0`.precision").alias("precision_0"),
        F.col("`0`.recall").alias("recall_0"),
        F.col("`0`.`f1-score`").alias("f1_0"),
        F.col("`0`.support").alias("support_0"),
        F.col("`1`.precision").alias("precision_1"),
        F.col("`1`.recall").alias("recall_1"),
        F.col("`1`.`f1-score`").alias("f1_1"),
        F.col("`1`.support").alias("support_1"),
        "accuracy",
        F.col("`macro avg`.precision").alias("macro_precision"),
        F.col("`macro avg`.recall").alias("macro_recall"),
        F.col("`macro avg`.`f1-score`").alias("macro_f1"),
        F.col("`weighted avg`.precision").alias("weighted_precision"),
        F.col("`weighted avg`.recall").alias("weighted_recall"),
        F.col("`weighted avg`.`f1-score`").alias("weighted_f1"),
        *[c for c in EVALUATION_COLUMNS[15:]],
    )


def write_metrics_json(report: DataFrame, path: str, key_cols: list[str]) -> None:
    """One JSON object per report row (per key) in the nested report layout."""
    nest_report(report, key_cols).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_metrics_json(spark: SparkSession, path: str, key_cols: list[str], key_types: dict[str, str]) -> DataFrame:
    schema = REPORT_JSON_SCHEMA + "".join(f", {k} {key_types.get(k, 'string')}" for k in key_cols)
    return flatten_report(spark.read.schema(schema).json(path), key_cols)


def metrics_report_roundtrip(
    spark: SparkSession, report: DataFrame, path: str, key_cols: list[str]
) -> DataFrame:
    """Write the report as nested JSON at ``path`` and return it read back and flattened."""
    key_types = {f.name: f.dataType.simpleString() for f in report.schema.fields if f.name in key_cols}
    write_metrics_json(report, path, key_cols)
    return read_metrics_json(spark, path, key_cols, key_types)
