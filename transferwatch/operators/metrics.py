"""Threshold selection and held-out evaluation over any (label, score) table.

All metrics are per group (usually ``model_version``) and exact:

* the precision-recall curve has one point per distinct score ``s``, with
  ``tp``/``fp`` counting rows scoring at least ``s``; no closing point is added;
* ROC-AUC is the share of (positive, negative) pairs ranked correctly, a tie
  counting one half: ``sum(neg(s) * (tp_above(s) + pos(s) / 2)) / (P * N)``;
* average precision is ``sum(pos(s) / P * precision(s))``, a step sum with no
  interpolation;
* the confusion counts and class report follow from alerts ``score >= t``;
  any 0/0 is 0.

Rows are first aggregated to one row per (group, score); running counts over
scores use range-partitioned windows, so no group is processed by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferwatch.operators.joins import join_profile
from transferwatch.operators.running import running_totals

SCORE = "fraud_score"
LABEL = "IsFraud"

REPORT_COLUMNS = [
    "precision_0",
    "recall_0",
    "f1_0",
    "support_0",
    "precision_1",
    "recall_1",
    "f1_1",
    "support_1",
    "accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
]
EVALUATION_COLUMNS = [*REPORT_COLUMNS, "roc_auc", "average_precision", "threshold", "TN", "FP", "FN", "TP"]


def evaluation_rows(df: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Rows that can be evaluated: both the score and the confirmed label are present."""
    return df.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())


def _div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def score_points(rows: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """One row per (group, distinct score) with its positive and negative counts."""
    return rows.groupBy(*group_cols, F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def class_totals(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Positives P and negatives N per group."""
    return points.groupBy(*group_cols).agg(
        F.sum("pos").cast("long").alias("P"), F.sum("neg").cast("long").alias("N")
    )


def curve_points(rows: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Distinct scores with pos, neg, tp, fp (rows scoring at least that), P and N."""
    points = score_points(rows, group_cols, score, label)
    ranked = running_totals(points, group_cols, "threshold", ["pos", "neg"], descending=True)
    ranked = ranked.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
    return ranked.join(class_totals(points, group_cols), group_cols, "inner")


def precision_recall_curve(
    rows: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL
) -> DataFrame:
    """Precision and recall with the alert threshold at every distinct score."""
    pts = curve_points(rows, group_cols, score, label)
    return pts.select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def best_threshold(curve: DataFrame, group_cols: list[str], min_recall: float = 0.70) -> DataFrame:
    """The most precise threshold whose recall is at least ``min_recall``.

    Only points with positive precision qualify; equal precisions go to the
    lowest threshold.  A group without a qualifying point gets no row.
    """
    best = (
        curve.filter((F.col("recall") >= F.lit(min_recall)) & (F.col("precision") > 0))
        .groupBy(*group_cols)
        .agg(
            F.min(
                F.struct(
                    (-F.col("precision")).alias("neg_precision"),
                    F.col("threshold").alias("threshold"),
                    F.col("precision").alias("precision"),
                    F.col("recall").alias("recall"),
                )
            ).alias("best")
        )
    )
    return best.select(*group_cols, "best.threshold", "best.precision", "best.recall")


def _alert(score: str, threshold: float | str) -> Column:
    t = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    return F.col(score) >= t


def confusion_matrix(
    rows: DataFrame, group_cols: list[str], threshold: float | str = 0.5, score: str = SCORE, label: str = LABEL
) -> DataFrame:
    """TN, FP, FN, TP per group; ``threshold`` is a number or a column of ``rows``."""
    alert = _alert(score, threshold)
    pos = F.col(label) == 1

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return rows.groupBy(*group_cols).agg(
        n(~pos & ~alert).alias("TN"),
        n(~pos & alert).alias("FP"),
        n(pos & ~alert).alias("FN"),
        n(pos & alert).alias("TP"),
    )


def classification_report(confusion: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("TN", "FP", "FN", "TP"))
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    step = confusion.select(
        *group_cols,
        "TN",
        "FP",
        "FN",
        "TP",
        p0.alias("precision_0"),
        r0.alias("recall_0"),
        (tn + fp).alias("support_0"),
        p1.alias("precision_1"),
        r1.alias("recall_1"),
        (fn + tp).alias("support_1"),
    )

    def f1(p: str, r: str) -> Column:
        return _div(2 * F.col(p) * F.col(r), F.col(p) + F.col(r))

    step = step.withColumns({"f1_0": f1("precision_0", "recall_0"), "f1_1": f1("precision_1", "recall_1")})
    s0, s1 = F.col("support_0"), F.col("support_1")
    total = s0 + s1

    def weighted(a: str, b: str) -> Column:
        return _div(F.col(a) * s0 + F.col(b) * s1, total)

    return step.select(
        *group_cols,
        *REPORT_COLUMNS[:8],
        _div(tp + tn, total).alias("accuracy"),
        ((F.col("precision_0") + F.col("precision_1")) / 2).alias("macro_precision"),
        ((F.col("recall_0") + F.col("recall_1")) / 2).alias("macro_recall"),
        ((F.col("f1_0") + F.col("f1_1")) / 2).alias("macro_f1"),
        weighted("precision_0", "precision_1").alias("weighted_precision"),
        weighted("recall_0", "recall_1").alias("weighted_recall"),
        weighted("f1_0", "f1_1").alias("weighted_f1"),
        "TN",
        "FP",
        "FN",
        "TP",
    )


def ranking_metrics(rows: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """ROC-AUC and average precision per group, with P and N; both null without both classes."""
    pts = curve_points(rows, group_cols, score, label)
    return pts.groupBy(*group_cols).agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(F.col("neg").cast("double") * ((F.col("tp") - F.col("pos")).cast("double") + F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("pos").cast("double") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap_num"),
    ).select(
        *group_cols,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_auc_num") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap_num") / F.col("positives")).alias("average_precision"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
    )


def roc_auc(rows: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    return ranking_metrics(rows, group_cols, score, label).select(*group_cols, "roc_auc", "positives", "negatives")


def average_precision(rows: DataFrame, group_cols: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    return ranking_metrics(rows, group_cols, score, label).select(*group_cols, "average_precision")


def evaluation_report(
    rows: DataFrame, group_cols: list[str], threshold: float | str = 0.5, score: str = SCORE, label: str = LABEL
) -> DataFrame:
    """Class report, ROC-AUC, average precision, threshold and the four counts per group.

    ``threshold`` is a number or a column of ``rows`` holding each group's threshold.
    """
    report = classification_report(confusion_matrix(rows, group_cols, threshold, score, label), group_cols)
    ranking = ranking_metrics(rows, group_cols, score, label).select(*group_cols, "roc_auc", "average_precision")
    if isinstance(threshold, str):
        thr = rows.groupBy(*group_cols).agg(F.first(threshold).cast("double").alias("threshold"))
        report = report.join(thr, group_cols, "left")
    else:
        report = report.withColumn("threshold", F.lit(float(threshold)))
    return report.join(ranking, group_cols, "left").select(*group_cols, *EVALUATION_COLUMNS)


def approx_roc_auc(
    rows: DataFrame,
    group_cols: list[str],
    max_error: float = 0.002,
    bins: int = 1 << 14,
    score: str = SCORE,
    label: str = LABEL,
) -> DataFrame:
    """ROC-AUC from a score histogram, refined until its error is at most ``max_error``.

    Pairs in different bins are ranked exactly and pairs sharing a bin count one half.  That is exact
    for a bin with a single score, so the error is at most ``sum(pos_b * neg_b) / (2 P N)`` over bins with
    several.  While that is too much, those bins alone are cut into 64 parts between their own lowest and
    highest scores, which always tells some scores apart, however close together they lie.
    """
    s = F.col(score).cast("double")
    lo, hi = rows.agg(F.min(s), F.max(s)).first()

    def part(low: Column, high: Column, n: int) -> Column:
        return F.when(low < high, F.least(F.floor((s - low) / (high - low) * n), F.lit(n - 1))).otherwise(0).cast("long")

    binned = rows.select(*group_cols, s.alias(score), label).withColumn("_bin", part(F.lit(lo), F.lit(hi), bins))
    while True:
        hist = binned.groupBy(*group_cols, "_bin").agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("neg"),
            F.min(s).alias("low"),
            F.max(s).alias("high"),
        ).persist()
        several = F.col("low") < F.col("high")
        bounds = hist.groupBy(*group_cols).agg(
            (F.sum(F.when(several, F.col("pos") * F.col("neg")).otherwise(0.0)) / F.nullif(2 * F.sum("pos") * F.sum("neg"), F.lit(0.0))).alias("bound")
        )
        if (bounds.agg(F.max("bound")).first()[0] or 0.0) <= max_error:
            break
        mixed = hist.filter(several & (F.col("pos") * F.col("neg") > 0)).select(*group_cols, "_bin", "low", "high")
        finer = F.when(F.col("low").isNotNull(), F.xxhash64("_bin", part(F.col("low"), F.col("high"), 64))).otherwise(F.col("_bin"))
        binned = join_profile(binned, mixed, [*group_cols, "_bin"]).withColumn("_bin", finer).drop("low", "high")
    both = (F.sum("pos") > 0) & (F.sum("neg") > 0)
    ranked = running_totals(hist, group_cols, "low", ["neg"], descending=False)
    return ranked.groupBy(*group_cols).agg(
        F.when(both, F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2)) / (F.sum("pos") * F.sum("neg"))).alias("roc_auc_approx"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    )
