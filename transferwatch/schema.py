"""Declared column types of the inputs and the model feature list."""

from __future__ import annotations

# Labelled transfer log: declared types, bound by column name.
P2P_LOG_COLUMNS: dict[str, str] = {
    "row_idx": "bigint",
    "EventTime": "timestamp_ntz",
    "UserID": "bigint",
    "RecipientID": "bigint",
    "Amount": "double",
    "Currency": "string",
    "IsFraud": "int",
}

# Merchant payment log.
TRANS_LOG_COLUMNS: dict[str, str] = {
    "EventTime": "timestamp_ntz",
    "UserID": "bigint",
    "MerchantID": "bigint",
    "Amount": "double",
    "Country": "string",
    "TransactionSuccessful": "int",
}

# Delivered inference batches; EventTime stays as delivered text.
P2P_BATCH_COLUMNS: dict[str, str] = {
    "batch_id": "bigint",
    "row_idx": "bigint",
    "EventTime": "string",
    "UserID": "bigint",
    "RecipientID": "bigint",
    "Amount": "double",
    "Currency": "string",
    "memo": "string",
}

# Production score log.
SCORED_TRANSFERS_COLUMNS: dict[str, str] = {
    "score_id": "bigint",
    "model_version": "string",
    "scored_at": "timestamp_ntz",
    "EventTime": "timestamp_ntz",
    "UserID": "bigint",
    "RecipientID": "bigint",
    "Amount": "double",
    "Currency": "string",
    "fraud_score": "double",
    "IsFraud": "int",
}

# Batch columns that must be present for a row to be scored (memo may be null).
BATCH_REQUIRED_COLUMNS = ["EventTime", "UserID", "RecipientID", "Amount", "Currency"]

SENDER_PROFILE_COLUMNS = [
    "sender_p2p_count",
    "sender_p2p_mean",
    "sender_p2p_sum",
    "sender_p2p_std",
    "sender_unique_recipients",
]
RECIPIENT_PROFILE_COLUMNS = [
    "recipient_p2p_count",
    "recipient_p2p_mean",
    "recipient_p2p_sum",
    "recipient_p2p_std",
    "recipient_unique_senders",
]
TRANSACTION_PROFILE_COLUMNS = [
    "sender_trans_count",
    "sender_trans_mean",
    "sender_trans_sum",
    "sender_trans_std",
    "sender_unique_merchant",
    "trans_success_rate",
    "trans_unique_countries",
]

# The 30 model features in their canonical order.
FEATURE_COLUMNS = [
    "UserID",
    "RecipientID",
    "Amount",
    "Currency",
    "sender_p2p_count",
    "sender_p2p_mean",
    "sender_p2p_sum",
    "sender_p2p_std",
    "sender_unique_recipients",
    "sender_p2p_z_score",
    "recipient_p2p_count",
    "recipient_p2p_mean",
    "recipient_p2p_sum",
    "recipient_p2p_std",
    "recipient_unique_senders",
    "recipient_p2p_z_score",
    "sender_p2p_amount_ratio",
    "recipient_p2p_amount_ratio",
    "sender_trans_count",
    "sender_trans_mean",
    "sender_trans_sum",
    "sender_trans_std",
    "sender_unique_merchant",
    "trans_success_rate",
    "trans_unique_countries",
    "pairs_p2p_count",
    "hour",
    "dayofweek",
    "month",
    "is_weekend",
]

# Features the classifier treats as categories.
CATEGORICAL_FEATURES = ["UserID", "RecipientID", "Currency"]

# Profile columns that are counts (long) rather than doubles.
COUNT_COLUMNS = {
    "sender_p2p_count",
    "sender_unique_recipients",
    "recipient_p2p_count",
    "recipient_unique_senders",
    "sender_trans_count",
    "sender_unique_merchant",
    "trans_unique_countries",
    "pairs_p2p_count",
}

# Column that carries the label in stored feature tables.
TARGET_COLUMN = "__target__"

# Small constant added to denominators of z-scores and amount ratios.
EPSILON = 1e-6

# Default split parameters: 80% train by time, the rest halved into
# validation and test; the first 20% of train only serves as history.
TRAIN_FRACTION = 0.8
WARMUP_FRACTION = 0.2

# Default recall floor for choosing the alert threshold.
MIN_RECALL = 0.70

# Texts that stand for a missing cell in delivered files (what common CSV readers take for missing).
MISSING_WORDS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
