"""Jobs over the production score log: alerts, curves, thresholds and held-out reports.

Every job groups by ``model_version`` (two versions run side by side), so the
same code reports each version separately.  Evaluation uses only rows whose
score and confirmed label are both present; repeats of a transfer under new
score ids all count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.functions.columns import month_start, ntz_literal
from transferwatch.operators import metrics as M
from transferwatch.schema import MIN_RECALL
from transferwatch.sources.exports import metrics_report_roundtrip, predictions_csv_roundtrip
from transferwatch.sources.tables import load_scored_transfers
from transferwatch.sources.workspace import new_run_id, workspace_path

VERSION = ["model_version"]


def _eval_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.evaluation_rows(load_scored_transfers(spark, tables_dir))


def apply_threshold_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Alert decision per scored row: 1 when the score is at least ``t``, null without a score."""
    scored = load_scored_transfers(spark, tables_dir)
    return scored.select(
        "score_id",
        "model_version",
        "fraud_score",
        F.when(F.col("fraud_score").isNull(), None)
        .when(F.col("fraud_score") >= F.lit(t), 1)
        .otherwise(0)
        .cast("int")
        .alias("is_fraud_pred"),
    )


def alert_summary_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Rows, scored rows and alerts per model version."""
    scored = load_scored_transfers(spark, tables_dir)
    return scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("fraud_score").alias("scored_rows"),
        F.sum(F.when(F.col("fraud_score") >= F.lit(t), 1).otherwise(0)).cast("long").alias("alerts"),
    )


def precision_recall_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall at every distinct score per model version."""
    return M.precision_recall_curve(_eval_rows(spark, tables_dir), VERSION)


def best_threshold_job(spark: SparkSession, tables_dir: str, min_recall: float = MIN_RECALL) -> DataFrame:
    """Most precise threshold keeping recall at least ``min_recall``, per model version."""
    curve = M.precision_recall_curve(_eval_rows(spark, tables_dir), VERSION)
    return M.best_threshold(curve, VERSION, min_recall)


def confusion_matrix_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """TN, FP, FN, TP per model version at threshold ``t``."""
    return M.confusion_matrix(_eval_rows(spark, tables_dir), VERSION, t).select(
        "model_version", "TN", "FP", "FN", "TP"
    )


def classification_report_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1, support, accuracy and averages per model version."""
    cm = M.confusion_matrix(_eval_rows(spark, tables_dir), VERSION, t)
    return M.classification_report(cm, VERSION).select("model_version", *M.REPORT_COLUMNS)


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC per model version with positive and negative counts."""
    return M.roc_auc(_eval_rows(spark, tables_dir), VERSION)


def average_precision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision (step sum, no interpolation) per model version."""
    return M.average_precision(_eval_rows(spark, tables_dir), VERSION)


def evaluation_report_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """The full held-out report per model version at threshold ``t``."""
    return M.evaluation_report(_eval_rows(spark, tables_dir), VERSION, t)


def approx_roc_auc_job(spark: SparkSession, tables_dir: str, max_error: float = 0.002) -> DataFrame:
    """ROC-AUC per model version from a score histogram, within ``max_error`` of the exact value."""
    return M.approx_roc_auc(_eval_rows(spark, tables_dir), VERSION, max_error=max_error)


def daily_alert_rates_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Daily alert volume, rate and confirmed hits per model version."""
    scored = load_scored_transfers(spark, tables_dir)
    alert = F.col("fraud_score") >= F.lit(t)
    daily = scored.groupBy("model_version", F.to_date("EventTime").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("fraud_score").alias("scored_rows"),
        F.sum(F.when(alert, 1).otherwise(0)).cast("long").alias("alerts"),
        F.sum(F.when(alert & (F.col("IsFraud") == 1), 1).otherwise(0)).cast("long").alias("confirmed_alerts"),
        F.sum(F.when(alert & F.col("IsFraud").isNull(), 1).otherwise(0)).cast("long").alias("open_alerts"),
    )
    return daily.select(
        "model_version",
        "event_date",
        "rows",
        "scored_rows",
        "alerts",
        F.when(F.col("scored_rows") > 0, F.col("alerts") / F.col("scored_rows")).alias("alert_rate"),
        "confirmed_alerts",
        "open_alerts",
    )


def monthly_score_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC and average precision per model version and calendar month, to spot drift."""
    rows = _eval_rows(spark, tables_dir).withColumn("month_start", month_start("EventTime"))
    groups = ["model_version", "month_start"]
    ranking = M.ranking_metrics(rows, groups)
    return ranking.select(
        *groups,
        (F.col("positives") + F.col("negatives")).alias("labelled_rows"),
        "positives",
        "roc_auc",
        # A month without both classes says nothing about ranking.
        F.when(F.col("negatives") > 0, F.col("average_precision")).alias("average_precision"),
    )


def score_log_evaluation_job(
    spark: SparkSession,
    tables_dir: str,
    validation: tuple[_dt.datetime, _dt.datetime] = (_dt.datetime(2023, 11, 1), _dt.datetime(2023, 12, 1)),
    test: tuple[_dt.datetime, _dt.datetime] = (_dt.datetime(2023, 12, 1), _dt.datetime(2024, 1, 1)),
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Per model version: threshold chosen on one month of confirmed scores, report on the next.

    A version without a qualifying threshold on validation gets no row.
    """
    rows = _eval_rows(spark, tables_dir)

    def window(bounds):
        return rows.filter((F.col("EventTime") >= ntz_literal(bounds[0])) & (F.col("EventTime") < ntz_literal(bounds[1])))

    chosen = M.best_threshold(M.precision_recall_curve(window(validation), VERSION), VERSION, min_recall)
    test_rows = window(test).join(chosen.select("model_version", F.col("threshold").alias("_t")), VERSION, "inner")
    return M.evaluation_report(test_rows, VERSION, "_t")


def export_predictions_csv_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Write scored rows with their alert decision as CSV with a header; return the file read back."""
    scored = load_scored_transfers(spark, tables_dir)
    rows = scored.select(
        "score_id",
        "model_version",
        "EventTime",
        "UserID",
        "RecipientID",
        "Amount",
        "Currency",
        "fraud_score",
        F.when(F.col("fraud_score").isNull(), None)
        .when(F.col("fraud_score") >= F.lit(t), 1)
        .otherwise(0)
        .cast("int")
        .alias("is_fraud_pred"),
    )
    path = workspace_path(spark, "exports", "score_log_predictions", new_run_id())
    return predictions_csv_roundtrip(spark, rows, path)


def export_metrics_json_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Write each model version's report as nested JSON; return the file read back and flattened."""
    report = M.evaluation_report(_eval_rows(spark, tables_dir), VERSION, t)
    path = workspace_path(spark, "exports", "score_log_metrics", new_run_id())
    return metrics_report_roundtrip(spark, report, path, VERSION)


# ---------------------------------------------------------------- reference SQL
#
# Naive SQL statements of what some of these jobs return (global windows, no
# bucketing), over a view named scored_transfers; used as independent checks.

_EVAL_ROWS_SQL = """
ev AS (
    SELECT model_version, fraud_score, IsFraud FROM scored_transfers
    WHERE fraud_score IS NOT NULL AND NOT isnan(fraud_score) AND IsFraud IS NOT NULL
),
pts AS (
    SELECT model_version, fraud_score AS threshold,
           CAST(sum(CASE WHEN IsFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pos,
           CAST(sum(CASE WHEN IsFraud = 1 THEN 0 ELSE 1 END) AS BIGINT) AS neg
    FROM ev GROUP BY model_version, fraud_score
),
curve AS (
    SELECT *,
           CAST(sum(pos) OVER (PARTITION BY model_version ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS tp,
           CAST(sum(neg) OVER (PARTITION BY model_version ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS fp,
           CAST(sum(pos) OVER (PARTITION BY model_version) AS BIGINT) AS P,
           CAST(sum(neg) OVER (PARTITION BY model_version) AS BIGINT) AS N
    FROM pts
)
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {_EVAL_ROWS_SQL}
SELECT model_version, threshold, tp, fp, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM curve
"""

BEST_THRESHOLD_SQL = f"""
WITH {_EVAL_ROWS_SQL},
pr AS (SELECT model_version, threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM curve),
ok AS (SELECT * FROM pr WHERE recall >= 0.7 AND precision > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY precision DESC, threshold ASC) AS rn FROM ok)
SELECT model_version, threshold, precision, recall FROM ranked WHERE rn = 1
"""

ROC_AUC_SQL = f"""
WITH {_EVAL_ROWS_SQL}
SELECT model_version,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0
            THEN sum(CAST(neg AS DOUBLE) * (tp - pos + pos / 2.0)) / (CAST(any_value(P) AS DOUBLE) * any_value(N)) END AS roc_auc,
       any_value(P) AS positives, any_value(N) AS negatives
FROM curve GROUP BY model_version
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_EVAL_ROWS_SQL}
SELECT model_version,
       CASE WHEN any_value(P) > 0 THEN sum(pos * (tp / (tp + fp))) / any_value(P) END AS average_precision
FROM curve GROUP BY model_version
"""

_CONFUSION_SQL = """
cm AS (
    SELECT model_version,
           CAST(sum(CASE WHEN IsFraud <> 1 AND fraud_score < 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS TN,
           CAST(sum(CASE WHEN IsFraud <> 1 AND fraud_score >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS FP,
           CAST(sum(CASE WHEN IsFraud = 1 AND fraud_score < 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS FN,
           CAST(sum(CASE WHEN IsFraud = 1 AND fraud_score >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS TP
    FROM ev GROUP BY model_version
),
r1 AS (
    SELECT *,
           CASE WHEN TN + FN > 0 THEN TN / (TN + FN) ELSE 0 END AS precision_0,
           CASE WHEN TN + FP > 0 THEN TN / (TN + FP) ELSE 0 END AS recall_0,
           TN + FP AS support_0,
           CASE WHEN TP + FP > 0 THEN TP / (TP + FP) ELSE 0 END AS precision_1,
           CASE WHEN TP + FN > 0 THEN TP / (TP + FN) ELSE 0 END AS recall_1,
           FN + TP AS support_1
    FROM cm
),
r2 AS (
    SELECT *,
           CASE WHEN precision_0 + recall_0 > 0 THEN 2 * precision_0 * recall_0 / (precision_0 + recall_0) ELSE 0 END AS f1_0,
           CASE WHEN precision_1 + recall_1 > 0 THEN 2 * precision_1 * recall_1 / (precision_1 + recall_1) ELSE 0 END AS f1_1
    FROM r1
),
report AS (
    SELECT model_version, precision_0, recall_0, f1_0, support_0, precision_1, recall_1, f1_1, support_1,
           (TP + TN) / (support_0 + support_1) AS accuracy,
           (precision_0 + precision_1) / 2 AS macro_precision,
           (recall_0 + recall_1) / 2 AS macro_recall,
           (f1_0 + f1_1) / 2 AS macro_f1,
           (precision_0 * support_0 + precision_1 * support_1) / (support_0 + support_1) AS weighted_precision,
           (recall_0 * support_0 + recall_1 * support_1) / (support_0 + support_1) AS weighted_recall,
           (f1_0 * support_0 + f1_1 * support_1) / (support_0 + support_1) AS weighted_f1,
           TN, FP, FN, TP
    FROM r2
)
"""

CONFUSION_MATRIX_SQL = f"WITH {_EVAL_ROWS_SQL}, {_CONFUSION_SQL} SELECT model_version, TN, FP, FN, TP FROM cm"

CLASSIFICATION_REPORT_SQL = f"""
WITH {_EVAL_ROWS_SQL}, {_CONFUSION_SQL}
SELECT model_version, precision_0, recall_0, f1_0, support_0, precision_1, recall_1, f1_1, support_1, accuracy,
       macro_precision, macro_recall, macro_f1, weighted_precision, weighted_recall, weighted_f1
FROM report
"""

EVALUATION_REPORT_SQL = f"""
WITH {_EVAL_ROWS_SQL}, {_CONFUSION_SQL},
rank_metrics AS (
    SELECT model_version,
           CASE WHEN any_value(P) > 0 AND any_value(N) > 0
                THEN sum(CAST(neg AS DOUBLE) * (tp - pos + pos / 2.0)) / (CAST(any_value(P) AS DOUBLE) * any_value(N)) END
               AS roc_auc,
           CASE WHEN any_value(P) > 0 THEN sum(pos * (tp / (tp + fp))) / any_value(P) END AS average_precision
    FROM curve GROUP BY model_version
)
SELECT r.model_version, precision_0, recall_0, f1_0, support_0, precision_1, recall_1, f1_1, support_1, accuracy,
       macro_precision, macro_recall, macro_f1, weighted_precision, weighted_recall, weighted_f1,
       k.roc_auc, k.average_precision, CAST(0.5 AS DOUBLE) AS threshold, TN, FP, FN, TP
FROM report r LEFT JOIN rank_metrics k ON r.model_version = k.model_version
"""

APPLY_THRESHOLD_SQL = """
SELECT score_id, model_version, fraud_score,
       CAST(CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS is_fraud_pred
FROM scored_transfers
"""

ALERT_SUMMARY_SQL = """
SELECT model_version, count(*) AS rows, count(fraud_score) AS scored_rows,
       CAST(sum(CASE WHEN fraud_score >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS alerts
FROM scored_transfers GROUP BY model_version
"""

DAILY_ALERT_RATES_SQL = """
SELECT model_version, CAST(EventTime AS DATE) AS event_date, count(*) AS rows, count(fraud_score) AS scored_rows,
       CAST(sum(CASE WHEN fraud_score >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS alerts,
       CASE WHEN count(fraud_score) > 0
            THEN sum(CASE WHEN fraud_score >= 0.5 THEN 1 ELSE 0 END) / count(fraud_score) END AS alert_rate,
       CAST(sum(CASE WHEN fraud_score >= 0.5 AND IsFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS confirmed_alerts,
       CAST(sum(CASE WHEN fraud_score >= 0.5 AND IsFraud IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS open_alerts
FROM scored_transfers GROUP BY model_version, CAST(EventTime AS DATE)
"""

MONTHLY_SCORE_METRICS_SQL = """
WITH ev AS (
    SELECT model_version, date_trunc('month', EventTime) AS month_start, fraud_score, IsFraud FROM scored_transfers
    WHERE fraud_score IS NOT NULL AND NOT isnan(fraud_score) AND IsFraud IS NOT NULL
),
pts AS (
    SELECT model_version, month_start, fraud_score,
           sum(CASE WHEN IsFraud = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN IsFraud = 1 THEN 0 ELSE 1 END) AS neg
    FROM ev GROUP BY ALL
),
curve AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY model_version, month_start ORDER BY fraud_score DESC ROWS UNBOUNDED PRECEDING) AS tp,
           sum(neg) OVER (PARTITION BY model_version, month_start ORDER BY fraud_score DESC ROWS UNBOUNDED PRECEDING) AS fp,
           sum(pos) OVER (PARTITION BY model_version, month_start) AS P,
           sum(neg) OVER (PARTITION BY model_version, month_start) AS N
    FROM pts
)
SELECT model_version, CAST(month_start AS TIMESTAMP) AS month_start, CAST(any_value(P) + any_value(N) AS BIGINT) AS labelled_rows,
       CAST(any_value(P) AS BIGINT) AS positives,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0
            THEN sum(CAST(neg AS DOUBLE) * (tp - pos + pos / 2.0)) / (CAST(any_value(P) AS DOUBLE) * any_value(N)) END AS roc_auc,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum(pos * (tp / (tp + fp))) / any_value(P) END AS average_precision
FROM curve GROUP BY model_version, month_start
"""
