"""Categorical encoding, the fraud classifier and scoring.

A plain target mean hands a one-row category its own label.  The sender, the recipient and the
currency are therefore encoded with ordered target statistics: a training row sees only rows of its
category at strictly earlier times, ``(earlier frauds + a * prior) / (earlier rows + a)``, and rows
scored later see the whole training set's statistics, unseen values getting the prior.  The running
counts of a hot sender are split across tasks by time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferwatch.functions.columns import epoch_micros
from transferwatch.operators.boosting import BoostedTrees, fit_boosted_trees
from transferwatch.operators.joins import join_profile
from transferwatch.operators.running import counts_before, range_edges
from transferwatch.operators.validation import ValidationError, missing_cell
from transferwatch.schema import CATEGORICAL_FEATURES, FEATURE_COLUMNS
from transferwatch.sources.workspace import stored

# Default boosting settings: 500 rounds, learning rate 0.05, depth 6, seed 42.
DEFAULT_ROUNDS = 500
LEARNING_RATE = 0.05
MAX_DEPTH = 6
SEED = 42
# Weight of the prior in the ordered target statistics.
PRIOR_WEIGHT = 1.0
# Categories with more than this part of the rows are counted in ranges of time, so there are fewer of them than this.
MOST_BUSY = 1000
# What tells one transfer from another, whatever was computed about it.
IDENTITY_COLUMNS = ["row_idx", "EventTime", "UserID", "RecipientID", "Amount", "Currency"]

NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in CATEGORICAL_FEATURES]


def encoded_name(column: str) -> str:
    return f"{column}_te"


def model_inputs(extra_features: list[str]) -> list[str]:
    """What the trees read: numeric features, encoded categories and the extra columns that the user named."""
    return [*NUMERIC_FEATURES, *map(encoded_name, CATEGORICAL_FEATURES), *extra_features]


def require_numbers(rows: DataFrame, columns: list[str]) -> None:
    """Fail unless each named column exists, is numeric and has no missing cell."""
    for c in columns:
        if c not in rows.columns:
            raise ValidationError(f"feature column {c} is absent")
        if not isinstance(rows.schema[c].dataType, T.NumericType):
            raise ValidationError(f"feature column {c} is not numeric")
    if columns:
        found = rows.agg(*(F.count_if(missing_cell(rows, c)).alias(c) for c in columns)).first().asDict()
        if any(found.values()):
            raise ValidationError(f"feature columns have missing cells: {found}")


@dataclass
class CategoryEncoding:
    """Training-set statistics per categorical value and the fraud prior."""

    prior: float
    weight: float
    tables: dict[str, DataFrame] = field(default_factory=dict)  # column -> (value, rows, frauds)


def fit_encoding(train: DataFrame, label: str, columns: list[str] = CATEGORICAL_FEATURES, weight: float = PRIOR_WEIGHT) -> CategoryEncoding:
    """Whole-training-set (rows, frauds) per value of each categorical column."""
    prior = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    # Stored, because they are read for training, for every scoring and for the bundle.
    tables = {
        c: stored(train.groupBy(F.col(c).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("frauds")
        ), "models", "encoding")
        for c in columns
    }
    return CategoryEncoding(float(prior), weight, tables)


def encode_training(train: DataFrame, enc: CategoryEncoding, label: str, time_col: str = "EventTime") -> DataFrame:
    """Ordered target statistics for training rows: only strictly earlier rows of a value count."""
    out = train
    # Found once on the rows as they are, not for each category on rows that must be grouped first.
    edges = range_edges(train.select(epoch_micros(time_col).cast("double").alias("_us")), "_us")
    for c, table in enc.tables.items():
        least = (table.agg(F.sum("rows")).first()[0] or 0) / MOST_BUSY
        busy = [r[0] for r in table.filter(F.col("rows") > least).select("value").collect()]
        counts = counts_before(train.select(c, time_col, label), c, time_col, label, edges, busy)
        mean = (F.col("pos") + F.lit(enc.weight * enc.prior)) / (F.col("cnt") + F.lit(enc.weight))
        earlier = counts.select(c, time_col, mean.alias(encoded_name(c)))
        out = out.join(earlier, [c, time_col], "left")
    return out


def encode_scoring(rows: DataFrame, enc: CategoryEncoding) -> DataFrame:
    """Whole-training-set statistics for rows scored after training; unseen values get the prior."""
    out = rows
    for c, table in enc.tables.items():
        stats = table.select(
            F.col("value").alias(c),
            ((F.col("frauds") + F.lit(enc.weight * enc.prior)) / (F.col("rows") + F.lit(enc.weight))).alias(encoded_name(c)),
        )
        out = join_profile(out, stats, [c]).withColumn(encoded_name(c), F.coalesce(encoded_name(c), F.lit(enc.prior)))
    return out


def fit_classifier(
    encoded_train: DataFrame, label: str, rounds: int = DEFAULT_ROUNDS, extra_features: list[str] | None = None,
    total: int | None = None,
) -> BoostedTrees:
    """Gradient-boosted trees with log loss, no class weights and no early stopping; ``total`` is the number of rows, if known."""
    inputs = model_inputs(extra_features or [])
    return fit_boosted_trees(encoded_train, inputs, label, IDENTITY_COLUMNS, rounds, LEARNING_RATE, MAX_DEPTH, SEED, total=total)


def score(model: BoostedTrees, encoded_rows: DataFrame, out: str = "fraud_score") -> DataFrame:
    """Class-1 probability of each row, as a double column."""
    return encoded_rows.withColumn(out, model.probability())
