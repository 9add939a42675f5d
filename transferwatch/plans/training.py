"""Training jobs: feature sets per period, classifier, alert threshold, bundle and held-out report.

Flow: validate both logs (whole tables) -> exact split instants -> features of
model-train, validation and test rows, each against history frozen at its own
start -> stored feature table (by split, with ``__target__``) -> ordered
target statistics and boosted trees fitted on model-train rows only -> the
most precise threshold keeping validation recall >= 0.70 -> one bundle with
model, statistics and threshold -> the test report, also written as JSON.

A trained bundle is registered under a fingerprint of the input rows and the
settings, so the jobs that need a model (evaluation, scoring, inference) reuse
it instead of training again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.functions.columns import ntz_literal
from transferwatch.operators import metrics as M
from transferwatch.operators import splits
from transferwatch.operators import validation as V
from transferwatch.operators.batch_features import batch_features
from transferwatch.operators.boosting import BoostedTrees
from transferwatch.operators.model import (
    DEFAULT_ROUNDS,
    CategoryEncoding,
    encode_scoring,
    encode_training,
    encoded_name,
    fit_classifier,
    fit_encoding,
    require_numbers,
    score,
)
from transferwatch.schema import CATEGORICAL_FEATURES, FEATURE_COLUMNS, MIN_RECALL, TARGET_COLUMN
from transferwatch.sources.exports import metrics_report_roundtrip
from transferwatch.sources.store import (
    Bundle,
    MissingArtifactError,
    find_bundle,
    input_fingerprint,
    load_bundle,
    load_feature_table,
    register_bundle,
    save_bundle,
    save_feature_table,
)
from transferwatch.sources.tables import load_p2p_log, load_trans_log, table_path
from transferwatch.sources.workspace import new_run_id, stored, workspace_path

FEATURE_TABLE_COLUMNS = ["split", "row_idx", "EventTime", *FEATURE_COLUMNS, TARGET_COLUMN]
SCORE_COLUMNS = ["row_idx", "EventTime", "IsFraud", "fraud_score"]


class ThresholdError(RuntimeError):
    """No threshold reaches the required recall on validation."""


def period_features(
    p2p: DataFrame, trans: DataFrame, b: splits.SplitBoundaries, extra_features: list[str] | None = None
) -> DataFrame:
    """Features of model-train, validation and test rows, each against its own frozen history.

    Each period is treated like one delivery, so both logs are aggregated once for all three.
    """
    starts = {"model_train": b.history_end, "validation": b.validation_start, "test": b.test_start}
    starts = {name: start for name, start in starts.items() if start is not None}
    extra = extra_features or []
    cutoff = F.lit(None).cast("timestamp_ntz")
    for name, start in starts.items():
        cutoff = F.when(F.col("split") == name, ntz_literal(start)).otherwise(cutoff)
    rows = splits.between(p2p, min(starts.values()), None).withColumn("split", splits.period_label(b)).withColumn("cutoff", cutoff)
    keep = ["split", "row_idx", "EventTime", "IsFraud", *extra]
    features = batch_features(rows, p2p, trans, sorted(set(starts.values())), keep)
    return features.withColumn(TARGET_COLUMN, F.col("IsFraud").cast("int")).select(*FEATURE_TABLE_COLUMNS, *extra)


def feature_table_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the features of these very logs are stored: logs that have grown get a new table."""
    key = hashlib.sha1(logs_fingerprint(spark, tables_dir).encode()).hexdigest()[:16]
    return workspace_path(spark, "feature_tables", key)


def build_training_feature_sets(
    spark: SparkSession, p2p: DataFrame, trans: DataFrame, table_dir: str, extra_features: list[str] | None = None
) -> DataFrame:
    """Validate, split, featurize and store; returns the stored table read back.

    ``extra_features`` names further numeric columns of the transfer log that go into the table.
    """
    extra = extra_features or []
    require_numbers(p2p, extra)
    V.require_training_inputs(V.training_input_report(p2p, trans))
    save_feature_table(spark, period_features(p2p, trans, splits.split_boundaries(p2p), extra), table_dir)
    return load_feature_table(spark, table_dir).select(*FEATURE_TABLE_COLUMNS, *extra)


def training_feature_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored 30-feature table of model-train, validation and test rows, with ``__target__``."""
    table_dir = feature_table_dir(spark, tables_dir)
    return build_training_feature_sets(spark, load_p2p_log(spark, tables_dir), load_trans_log(spark, tables_dir), table_dir)


def stored_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature table of these logs, built first when there is none."""
    try:
        return load_feature_table(spark, feature_table_dir(spark, tables_dir))
    except MissingArtifactError:
        return training_feature_sets_job(spark, tables_dir)


def split_rows(features: DataFrame, split: str) -> DataFrame:
    """The rows of one split with their label as ``IsFraud``."""
    return features.filter(F.col("split") == split).withColumn("IsFraud", F.col(TARGET_COLUMN))


def feature_table_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the training feature table (replacing what readers see) and read it back."""
    return training_feature_sets_job(spark, tables_dir)


# ---------------------------------------------------------------- model


def _score_rows(model: BoostedTrees, encoding: CategoryEncoding, rows: DataFrame) -> DataFrame:
    return score(model, encode_scoring(rows, encoding))


def choose_threshold(validation_scores: DataFrame, min_recall: float = MIN_RECALL):
    """Best validation threshold as (threshold, precision, recall); raises when none qualifies."""
    one = validation_scores.withColumn("_all", F.lit(1))
    curve = M.precision_recall_curve(one, ["_all"], "fraud_score", "IsFraud")
    best = M.best_threshold(curve, ["_all"], min_recall).first()
    if best is None:
        raise ThresholdError(f"no validation threshold reaches recall {min_recall}")
    return best["threshold"], best["precision"], best["recall"]


def train_bundle(
    spark: SparkSession,
    features: DataFrame,
    bundle_root: str,
    rounds: int = DEFAULT_ROUNDS,
    min_recall: float = MIN_RECALL,
    extra_features: list[str] | None = None,
) -> Bundle:
    """Fit on model-train rows, choose the threshold on validation, save and return the bundle.

    The bundle names the model's features, ``extra_features`` included, so scoring reads the same.
    """
    train = features.filter(F.col("split") == "model_train")
    encoding = fit_encoding(train, TARGET_COLUMN)
    # Counted before they are encoded, so only rows that the trees learn from are ever joined with all their features.
    model = fit_classifier(encode_training(train, encoding, TARGET_COLUMN), TARGET_COLUMN, rounds, extra_features, train.count())
    val_scores = _score_rows(model, encoding, split_rows(features, "validation")).select(*SCORE_COLUMNS)
    threshold, precision, recall = choose_threshold(stored(val_scores, "models", "validation"), min_recall)
    path = save_bundle(
        spark,
        bundle_root,
        model,
        encoding,
        threshold,
        {"rounds": rounds, "min_recall": min_recall, "validation_precision": precision, "validation_recall": recall},
    )
    return load_bundle(spark, path)


def model_registry(spark: SparkSession) -> str:
    return workspace_path(spark, "models", "registry")


def logs_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    return input_fingerprint(spark, table_path(tables_dir, "p2p_log"), table_path(tables_dir, "trans_log"))


def model_key(spark: SparkSession, tables_dir: str, rounds: int = DEFAULT_ROUNDS) -> str:
    """Registry key of a bundle: the input logs' file fingerprint and the training settings."""
    return f"{logs_fingerprint(spark, tables_dir)}|rounds={rounds}"


def saved_bundle(spark: SparkSession, path: str | None = None) -> Bundle:
    """The bundle at ``path``, or the newest one registered; an error if there is none.  Never trains."""
    path = path or find_bundle(spark, model_registry(spark))
    if path is None:
        raise MissingArtifactError("no model bundle was ever saved; train one first")
    return load_bundle(spark, path)


def test_scores(spark: SparkSession, tables_dir: str, bundle: Bundle) -> DataFrame:
    """Scores of the test rows of the stored feature table (built first when absent)."""
    return _score_rows(bundle.model, bundle.encoding, split_rows(stored_feature_sets(spark, tables_dir), "test"))


def report_for(scores: DataFrame, threshold: float) -> DataFrame:
    """The held-out report of scored rows at ``threshold`` as one row."""
    one = scores.withColumn("_all", F.lit(1))
    return M.evaluation_report(one, ["_all"], threshold).drop("_all")


def train_on_logs(
    spark: SparkSession,
    p2p: DataFrame,
    trans: DataFrame,
    table_dir: str,
    rounds: int = DEFAULT_ROUNDS,
    extra_features: list[str] | None = None,
) -> tuple[DataFrame, Bundle]:
    """Store the features of both logs at ``table_dir``, train on them and save a bundle; returns (features, bundle)."""
    features = build_training_feature_sets(spark, p2p, trans, table_dir, extra_features)
    bundles = workspace_path(spark, "models", "bundles")
    return features, train_bundle(spark, features, bundles, rounds, extra_features=extra_features)


def train_fraud_model(spark: SparkSession, tables_dir: str, rounds: int = DEFAULT_ROUNDS):
    """Train, choose the threshold, save and register the bundle; returns (test report, bundle)."""
    p2p, trans = load_p2p_log(spark, tables_dir), load_trans_log(spark, tables_dir)
    features, bundle = train_on_logs(spark, p2p, trans, feature_table_dir(spark, tables_dir), rounds)
    register_bundle(spark, model_registry(spark), model_key(spark, tables_dir, rounds), bundle.path)
    scores = _score_rows(bundle.model, bundle.encoding, split_rows(features, "test")).select(*SCORE_COLUMNS)
    scores = stored(scores, "models", "test")  # read once for each part of the report
    report = metrics_report_roundtrip(spark, report_for(scores, bundle.threshold), f"{bundle.path}/metrics", [])
    return report, bundle


def train_with_extra_features(
    spark: SparkSession, p2p: DataFrame, trans: DataFrame, extra_features: list[str], rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Train with named columns of the transfer log as further numeric features, and score the test rows.

    The columns must be numeric and without missing cells, in training and wherever the bundle scores later.
    Other extra columns are never read.  The bundle is saved but not registered: jobs that take the newest
    bundle go on using one that needs the standard columns only.
    """
    table_dir = workspace_path(spark, "feature_tables", new_run_id())
    features, bundle = train_on_logs(spark, p2p, trans, table_dir, rounds, extra_features)
    scored = _score_rows(bundle.model, bundle.encoding, split_rows(features, "test"))
    alert = (F.col("fraud_score") >= F.lit(bundle.threshold)).cast("int").alias("is_fraud_pred")
    return scored.select("row_idx", "EventTime", "IsFraud", *extra_features, "fraud_score", alert)


def train_fraud_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and register a bundle; return its held-out test report (also written as JSON)."""
    report, _ = train_fraud_model(spark, tables_dir)
    return report


def evaluate_saved_model_job(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Recompute the held-out test report of a saved bundle (the newest by default), without training."""
    bundle = saved_bundle(spark, bundle_path)
    scores = stored(test_scores(spark, tables_dir, bundle).select(*SCORE_COLUMNS), "models", "test")
    report = report_for(scores, bundle.threshold)
    return metrics_report_roundtrip(spark, report, workspace_path(spark, "reports", new_run_id()), [])


def train_classifier_job(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Scores of the validation rows by a saved bundle's classifier, which was fitted on model-train rows."""
    bundle = saved_bundle(spark, bundle_path)
    rows = split_rows(stored_feature_sets(spark, tables_dir), "validation")
    return _score_rows(bundle.model, bundle.encoding, rows).select(*SCORE_COLUMNS)


def select_model_threshold_job(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """The validation threshold of the trained classifier: threshold, precision, recall."""
    scores = stored(train_classifier_job(spark, tables_dir, bundle_path), "models", "validation")  # scored once, read several times
    threshold, precision, recall = choose_threshold(scores)
    return spark.createDataFrame([(threshold, precision, recall)], "threshold double, precision double, recall double")


def score_transfers_job(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Fraud probability of every held-out test transfer."""
    bundle = saved_bundle(spark, bundle_path)
    return test_scores(spark, tables_dir, bundle).select(*SCORE_COLUMNS)


def model_bundle_roundtrip_job(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Save the trained model and threshold as a new bundle, load it back, and score with both."""
    original = saved_bundle(spark, bundle_path)
    copy_path = save_bundle(
        spark, workspace_path(spark, "models", "copies"), original.model, original.encoding, original.threshold
    )
    loaded = load_bundle(spark, copy_path)
    # Both models score the same row, so copies and rows without an index need no pairing.
    rows = encode_scoring(split_rows(stored_feature_sets(spark, tables_dir), "test"), original.encoding)
    both = score(loaded.model, score(original.model, rows, "score_saved"), "score_loaded")
    return both.select("row_idx", "EventTime", "score_saved", "score_loaded", F.lit(loaded.threshold).alias("threshold"))


def encode_categoricals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded sender, recipient and currency for every featurized row.

    Model-train rows get ordered target statistics (strictly earlier rows of
    the same value); validation and test rows get whole-training-set statistics,
    unseen values the training fraud rate.
    """
    features = training_feature_sets_job(spark, tables_dir)
    train = features.filter(F.col("split") == "model_train")
    encoding = fit_encoding(train, TARGET_COLUMN)
    cols = ["split", "row_idx", "EventTime", *CATEGORICAL_FEATURES, *[encoded_name(c) for c in CATEGORICAL_FEATURES]]
    trained = encode_training(train, encoding, TARGET_COLUMN).select(*cols)
    later = encode_scoring(features.filter(F.col("split") != "model_train"), encoding).select(*cols)
    return trained.unionByName(later)
