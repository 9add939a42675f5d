"""Whether a delivery still looks like the rows that the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transferwatch.operators import splits
from transferwatch.operators.drift import feature_drift
from transferwatch.operators.features import build_features
from transferwatch.plans.inference import featurize_batches
from transferwatch.schema import CATEGORICAL_FEATURES, FEATURE_COLUMNS
from transferwatch.sources.tables import load_p2p_batch, load_p2p_log, load_trans_log
from transferwatch.sources.workspace import stored


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scorable batch and feature: its distance from the model-train rows, before its scores are trusted."""
    p2p, trans = load_p2p_log(spark, tables_dir), load_trans_log(spark, tables_dir)
    b = splits.split_boundaries(p2p)
    trained_on = splits.between(p2p, b.history_end, b.validation_start)
    reference = build_features(trained_on, splits.before(p2p, b.history_end), splits.before(trans, b.history_end))
    delivered = featurize_batches(load_p2p_batch(spark, tables_dir), p2p, trans)
    numbers = [c for c in FEATURE_COLUMNS if c not in CATEGORICAL_FEATURES]
    return feature_drift(stored(delivered, "drift", "delivered"), stored(reference, "drift", "reference"), "batch_id", numbers, CATEGORICAL_FEATURES)
