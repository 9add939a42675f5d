"""Jobs over the labelled logs: scans, time splits, profiles and the feature table of the test period.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet``, and returns a lazy DataFrame.  Boundaries are
computed first (a few small aggregate actions) and enter the plans as literals,
so filters on ``EventTime`` reach the Parquet scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.functions.columns import calendar_columns
from transferwatch.operators import features as feat
from transferwatch.operators import profiles, splits
from transferwatch.operators.order_stats import time_order_statistics, time_range
from transferwatch.sources.tables import (
    load_p2p_log,
    load_trans_log,
    scan_p2p_batch,
    scan_p2p_log,
    scan_trans_log,
    table_path,
)


# ---------------------------------------------------------------- scans


def scan_p2p_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transfer log bound by name to its declared types; fails on a missing or empty source."""
    return scan_p2p_log(spark, table_path(tables_dir, "p2p_log"))


def scan_trans_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment log bound by name to its declared types; fails on a missing or empty source."""
    return scan_trans_log(spark, table_path(tables_dir, "trans_log"))


def scan_p2p_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered batches as delivered, raw text and nulls and extra columns kept; fails on an empty table."""
    return scan_p2p_batch(spark, table_path(tables_dir, "p2p_batch"))


# ---------------------------------------------------------------- splits


def split_boundaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: n, validation_start, test_start, n_train, history_end."""
    b = splits.split_boundaries(load_p2p_log(spark, tables_dir))
    return splits.boundaries_frame(spark, b)


def approx_split_boundaries_job(
    spark: SparkSession, tables_dir: str, rank_tolerance: float = 0.001
) -> DataFrame:
    """Quick split preview: instants whose rank is within ``rank_tolerance * n`` of the exact ones.

    The histogram search stops as soon as the bucket holding the position has
    at most that many rows, which on most data is the first pass.
    """
    p2p = load_p2p_log(spark, tables_dir)
    rng = time_range(p2p, "EventTime")
    if rng.rows == 0:
        raise ValueError("the transfer log is empty; it cannot be split")
    n = rng.rows
    tol = max(1, int(rank_tolerance * n))
    val, test = time_order_statistics(
        p2p, "EventTime", [int(n * 0.8), int(n * 0.9)], known_range=rng, tolerance=tol
    )
    return spark.createDataFrame(
        [(n, val.value, test.value)],
        "n bigint, validation_start_approx timestamp_ntz, test_start_approx timestamp_ntz",
    )


def split_p2p_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer with its split: train, validation or test."""
    p2p = load_p2p_log(spark, tables_dir)
    return splits.label_splits(p2p, splits.split_boundaries(p2p))


def split_trans_aligned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment with its split, cut at the transfer log's boundaries."""
    b = splits.split_boundaries(load_p2p_log(spark, tables_dir))
    return splits.label_splits(load_trans_log(spark, tables_dir), b)


def warmup_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training transfers as warm-up history or model-train rows."""
    p2p = load_p2p_log(spark, tables_dir)
    return splits.warmup_roles(p2p, splits.split_boundaries(p2p))


def split_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes, fraud, history and cold starts per period, to audit a split."""
    p2p = load_p2p_log(spark, tables_dir)
    trans = load_trans_log(spark, tables_dir)
    return splits.split_summary(spark, p2p, trans, splits.split_boundaries(p2p))


# ---------------------------------------------------------------- profiles


def _test_start(spark: SparkSession, tables_dir: str):
    return splits.split_boundaries(load_p2p_log(spark, tables_dir)).test_start


def sender_profile_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sender profiles frozen at ``as_of`` (default: the test period start)."""
    as_of = as_of or _test_start(spark, tables_dir)
    return profiles.sender_profile(splits.before(load_p2p_log(spark, tables_dir), as_of))


def approx_sender_profile_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sender profiles with a sketched distinct-recipient count, for very large histories."""
    as_of = as_of or _test_start(spark, tables_dir)
    return profiles.approx_sender_profile(splits.before(load_p2p_log(spark, tables_dir), as_of))


def recipient_profile_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recipient profiles frozen at ``as_of`` (default: the test period start)."""
    as_of = as_of or _test_start(spark, tables_dir)
    return profiles.recipient_profile(splits.before(load_p2p_log(spark, tables_dir), as_of))


def transaction_profile_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Payer profiles from the payment log frozen at ``as_of`` (default: the test period start)."""
    as_of = as_of or _test_start(spark, tables_dir)
    return profiles.transaction_profile(splits.before(load_trans_log(spark, tables_dir), as_of))


def pair_counts_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Directed pair counts frozen at ``as_of`` (default: the test period start)."""
    as_of = as_of or _test_start(spark, tables_dir)
    return profiles.pair_counts(splits.before(load_p2p_log(spark, tables_dir), as_of))


# ---------------------------------------------------------------- test-period features


def _test_period(spark: SparkSession, tables_dir: str):
    p2p = load_p2p_log(spark, tables_dir)
    b = splits.split_boundaries(p2p)
    test = splits.between(p2p, b.test_start, None)
    return p2p, test, splits.before(p2p, b.test_start), b


def sender_unusualness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each test transfer's amount is for its sender's frozen history."""
    _, test, history, _ = _test_period(spark, tables_dir)
    rows = feat.attach_sender_profile(
        test.select("row_idx", "EventTime", "UserID", "Amount"), profiles.sender_profile(history)
    )
    return rows.select(
        "row_idx",
        "EventTime",
        "UserID",
        "Amount",
        "sender_p2p_count",
        "sender_p2p_mean",
        "sender_p2p_std",
        "sender_p2p_z_score",
        "sender_p2p_amount_ratio",
    )


def recipient_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test transfer's recipient history and how unusual the amount is for it."""
    _, test, history, _ = _test_period(spark, tables_dir)
    rows = feat.attach_recipient_profile(
        test.select("row_idx", "EventTime", "RecipientID", "Amount"), profiles.recipient_profile(history)
    )
    return rows.select(
        "row_idx",
        "EventTime",
        "RecipientID",
        "Amount",
        "recipient_p2p_count",
        "recipient_p2p_mean",
        "recipient_p2p_sum",
        "recipient_p2p_std",
        "recipient_unique_senders",
        "recipient_p2p_z_score",
        "recipient_p2p_amount_ratio",
    )


def transaction_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test transfer's sender payment history from the merchant log."""
    p2p = load_p2p_log(spark, tables_dir)
    b = splits.split_boundaries(p2p)
    test = splits.between(p2p, b.test_start, None).select("row_idx", "EventTime", "UserID")
    payer = profiles.transaction_profile(splits.before(load_trans_log(spark, tables_dir), b.test_start))
    rows = feat.attach_transaction_profile(test, payer)
    return rows.select(
        "row_idx",
        "EventTime",
        "UserID",
        "sender_trans_count",
        "sender_trans_mean",
        "sender_trans_sum",
        "sender_trans_std",
        "sender_unique_merchant",
        "trans_success_rate",
        "trans_unique_countries",
    )


def pair_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test transfer with the number of earlier transfers of the same directed pair."""
    _, test, history, _ = _test_period(spark, tables_dir)
    rows = feat.attach_pair_counts(
        test.select("row_idx", "EventTime", "UserID", "RecipientID"), profiles.pair_counts(history)
    )
    return rows.select("row_idx", "EventTime", "UserID", "RecipientID", "pairs_p2p_count")


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, weekday (Monday 0), month and weekend flag of every transfer."""
    p2p = load_p2p_log(spark, tables_dir)
    return p2p.select("row_idx", "EventTime", *[c.alias(n) for n, c in calendar_columns("EventTime").items()])


def build_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 features of every test-period transfer against both logs frozen at test start."""
    p2p = load_p2p_log(spark, tables_dir)
    trans = load_trans_log(spark, tables_dir)
    b = splits.split_boundaries(p2p)
    test = splits.between(p2p, b.test_start, None)
    return feat.build_features(
        test,
        splits.before(p2p, b.test_start),
        splits.before(trans, b.test_start),
        keep=["row_idx", "EventTime", "IsFraud"],
    )


# ---------------------------------------------------------------- reference SQL
#
# Plain SQL statements of what some of these jobs return, written naively (a
# global sort and row numbers) over views named after the input tables.  They
# serve as independent checks in the tests; they are not how the jobs run.

SPLIT_POSITIONS_SQL = """
ordered AS (
    SELECT EventTime, row_number() OVER (ORDER BY EventTime) - 1 AS pos, count(*) OVER () AS n
    FROM p2p_log
),
bounds AS (
    SELECT any_value(n) AS n,
           max(EventTime) FILTER (WHERE pos = floor(n * CAST(0.8 AS DOUBLE))) AS validation_start,
           max(EventTime) FILTER (WHERE pos = floor(n * CAST(0.9 AS DOUBLE))) AS test_start
    FROM ordered
),
train_size AS (
    SELECT count(*) AS n_train FROM p2p_log, bounds WHERE p2p_log.EventTime < bounds.validation_start
),
boundaries AS (
    SELECT bounds.n, bounds.validation_start, bounds.test_start, train_size.n_train,
           (SELECT max(EventTime) FROM ordered
            WHERE pos = floor(train_size.n_train * CAST(0.2 AS DOUBLE)) AND train_size.n_train > 0) AS history_end
    FROM bounds, train_size
)
"""

SPLIT_BOUNDARIES_SQL = f"WITH {SPLIT_POSITIONS_SQL} SELECT n, validation_start, test_start, n_train, history_end FROM boundaries"

SPLIT_P2P_SQL = f"""
WITH {SPLIT_POSITIONS_SQL}
SELECT p.row_idx, p.EventTime, p.UserID, p.RecipientID, p.Amount, p.Currency, p.IsFraud,
       CASE WHEN p.EventTime < b.validation_start THEN 'train'
            WHEN p.EventTime < b.test_start THEN 'validation' ELSE 'test' END AS split
FROM p2p_log p, boundaries b
"""

SPLIT_TRANS_ALIGNED_SQL = f"""
WITH {SPLIT_POSITIONS_SQL}
SELECT t.EventTime, t.UserID, t.MerchantID, t.Amount, t.Country, t.TransactionSuccessful,
       CASE WHEN t.EventTime < b.validation_start THEN 'train'
            WHEN t.EventTime < b.test_start THEN 'validation' ELSE 'test' END AS split
FROM trans_log t, boundaries b
"""

WARMUP_SPLIT_SQL = f"""
WITH {SPLIT_POSITIONS_SQL}
SELECT p.row_idx, p.EventTime, p.UserID, p.RecipientID, p.Amount, p.Currency, p.IsFraud,
       CASE WHEN p.EventTime < b.history_end THEN 'warmup' ELSE 'model_train' END AS role
FROM p2p_log p, boundaries b
WHERE p.EventTime < b.validation_start
"""

_SENDER_PROFILE_SELECT = """
SELECT UserID, count(*) AS sender_p2p_count, avg(Amount) AS sender_p2p_mean, sum(Amount) AS sender_p2p_sum,
       coalesce(stddev_samp(Amount), 0) AS sender_p2p_std, count(DISTINCT RecipientID) AS sender_unique_recipients
FROM p2p_log, boundaries b WHERE p2p_log.EventTime < b.test_start GROUP BY UserID
"""

_RECIPIENT_PROFILE_SELECT = """
SELECT RecipientID, count(*) AS recipient_p2p_count, avg(Amount) AS recipient_p2p_mean,
       sum(Amount) AS recipient_p2p_sum, coalesce(stddev_samp(Amount), 0) AS recipient_p2p_std,
       count(DISTINCT UserID) AS recipient_unique_senders
FROM p2p_log, boundaries b WHERE p2p_log.EventTime < b.test_start GROUP BY RecipientID
"""

_TRANSACTION_PROFILE_SELECT = """
SELECT UserID, count(*) AS sender_trans_count, avg(Amount) AS sender_trans_mean, sum(Amount) AS sender_trans_sum,
       coalesce(stddev_samp(Amount), 0) AS sender_trans_std, count(DISTINCT MerchantID) AS sender_unique_merchant,
       avg(CAST(TransactionSuccessful AS DOUBLE)) AS trans_success_rate,
       count(DISTINCT Country) AS trans_unique_countries
FROM trans_log, boundaries b WHERE trans_log.EventTime < b.test_start GROUP BY UserID
"""

_PAIR_COUNTS_SELECT = """
SELECT UserID, RecipientID, count(*) AS pairs_p2p_count
FROM p2p_log, boundaries b WHERE p2p_log.EventTime < b.test_start GROUP BY UserID, RecipientID
"""

SENDER_PROFILE_SQL = f"WITH {SPLIT_POSITIONS_SQL} {_SENDER_PROFILE_SELECT}"
RECIPIENT_PROFILE_SQL = f"WITH {SPLIT_POSITIONS_SQL} {_RECIPIENT_PROFILE_SELECT}"
TRANSACTION_PROFILE_SQL = f"WITH {SPLIT_POSITIONS_SQL} {_TRANSACTION_PROFILE_SELECT}"
PAIR_COUNTS_SQL = f"WITH {SPLIT_POSITIONS_SQL} {_PAIR_COUNTS_SELECT}"

_TEST_FEATURES_CTE = f"""
{SPLIT_POSITIONS_SQL},
test_rows AS (SELECT p.* FROM p2p_log p, boundaries b WHERE p.EventTime >= b.test_start),
sp AS ({_SENDER_PROFILE_SELECT}),
rp AS ({_RECIPIENT_PROFILE_SELECT}),
tp AS ({_TRANSACTION_PROFILE_SELECT}),
pc AS ({_PAIR_COUNTS_SELECT}),
joined AS (
    SELECT t.row_idx, t.EventTime, t.IsFraud, t.UserID, t.RecipientID, t.Amount, t.Currency,
           coalesce(sp.sender_p2p_count, 0) AS sender_p2p_count, coalesce(sp.sender_p2p_mean, 0) AS sender_p2p_mean,
           coalesce(sp.sender_p2p_sum, 0) AS sender_p2p_sum, coalesce(sp.sender_p2p_std, 0) AS sender_p2p_std,
           coalesce(sp.sender_unique_recipients, 0) AS sender_unique_recipients,
           coalesce(rp.recipient_p2p_count, 0) AS recipient_p2p_count,
           coalesce(rp.recipient_p2p_mean, 0) AS recipient_p2p_mean,
           coalesce(rp.recipient_p2p_sum, 0) AS recipient_p2p_sum,
           coalesce(rp.recipient_p2p_std, 0) AS recipient_p2p_std,
           coalesce(rp.recipient_unique_senders, 0) AS recipient_unique_senders,
           coalesce(tp.sender_trans_count, 0) AS sender_trans_count,
           coalesce(tp.sender_trans_mean, 0) AS sender_trans_mean,
           coalesce(tp.sender_trans_sum, 0) AS sender_trans_sum,
           coalesce(tp.sender_trans_std, 0) AS sender_trans_std,
           coalesce(tp.sender_unique_merchant, 0) AS sender_unique_merchant,
           coalesce(tp.trans_success_rate, 0) AS trans_success_rate,
           coalesce(tp.trans_unique_countries, 0) AS trans_unique_countries,
           coalesce(pc.pairs_p2p_count, 0) AS pairs_p2p_count
    FROM test_rows t
    LEFT JOIN sp ON t.UserID = sp.UserID
    LEFT JOIN rp ON t.RecipientID = rp.RecipientID
    LEFT JOIN tp ON t.UserID = tp.UserID
    LEFT JOIN pc ON t.UserID = pc.UserID AND t.RecipientID = pc.RecipientID
),
scored AS (
    SELECT *,
           CASE WHEN sender_p2p_count > 0 THEN (Amount - sender_p2p_mean) / (sender_p2p_std + 1e-6) ELSE 0 END
               AS sender_p2p_z_score,
           CASE WHEN recipient_p2p_count > 0 THEN (Amount - recipient_p2p_mean) / (recipient_p2p_std + 1e-6) ELSE 0 END
               AS recipient_p2p_z_score,
           CASE WHEN sender_p2p_count > 0 AND sender_p2p_mean + 1e-6 <> 0
                THEN Amount / (sender_p2p_mean + 1e-6) ELSE 0 END AS sender_p2p_amount_ratio,
           CASE WHEN recipient_p2p_count > 0 AND recipient_p2p_mean + 1e-6 <> 0
                THEN Amount / (recipient_p2p_mean + 1e-6) ELSE 0 END AS recipient_p2p_amount_ratio,
           CAST(hour(EventTime) AS INTEGER) AS hour, CAST(isodow(EventTime) - 1 AS INTEGER) AS dayofweek,
           CAST(month(EventTime) AS INTEGER) AS month,
           CASE WHEN isodow(EventTime) >= 6 THEN 1 ELSE 0 END AS is_weekend
    FROM joined
)
"""

SENDER_UNUSUALNESS_SQL = f"""
WITH {_TEST_FEATURES_CTE}
SELECT row_idx, EventTime, UserID, Amount, sender_p2p_count, sender_p2p_mean, sender_p2p_std,
       sender_p2p_z_score, sender_p2p_amount_ratio
FROM scored
"""

RECIPIENT_FEATURES_SQL = f"""
WITH {_TEST_FEATURES_CTE}
SELECT row_idx, EventTime, RecipientID, Amount, recipient_p2p_count, recipient_p2p_mean, recipient_p2p_sum,
       recipient_p2p_std, recipient_unique_senders, recipient_p2p_z_score, recipient_p2p_amount_ratio
FROM scored
"""

TRANSACTION_FEATURES_SQL = f"""
WITH {_TEST_FEATURES_CTE}
SELECT row_idx, EventTime, UserID, sender_trans_count, sender_trans_mean, sender_trans_sum, sender_trans_std,
       sender_unique_merchant, trans_success_rate, trans_unique_countries
FROM scored
"""

PAIR_FEATURES_SQL = f"""
WITH {_TEST_FEATURES_CTE}
SELECT row_idx, EventTime, UserID, RecipientID, pairs_p2p_count FROM scored
"""

BUILD_FEATURES_SQL = f"""
WITH {_TEST_FEATURES_CTE}
SELECT row_idx, EventTime, IsFraud, UserID, RecipientID, Amount, Currency,
       sender_p2p_count, sender_p2p_mean, sender_p2p_sum, sender_p2p_std, sender_unique_recipients,
       sender_p2p_z_score, recipient_p2p_count, recipient_p2p_mean, recipient_p2p_sum, recipient_p2p_std,
       recipient_unique_senders, recipient_p2p_z_score, sender_p2p_amount_ratio, recipient_p2p_amount_ratio,
       sender_trans_count, sender_trans_mean, sender_trans_sum, sender_trans_std, sender_unique_merchant,
       trans_success_rate, trans_unique_countries, pairs_p2p_count, hour, dayofweek, month, is_weekend
FROM scored
"""

CALENDAR_FEATURES_SQL = """
SELECT row_idx, EventTime, CAST(hour(EventTime) AS INTEGER) AS hour,
       CAST(isodow(EventTime) - 1 AS INTEGER) AS dayofweek, CAST(month(EventTime) AS INTEGER) AS month,
       CASE WHEN isodow(EventTime) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM p2p_log
"""

SCAN_P2P_LOG_SQL = "SELECT row_idx, EventTime, UserID, RecipientID, Amount, Currency, IsFraud FROM p2p_log"
SCAN_TRANS_LOG_SQL = "SELECT EventTime, UserID, MerchantID, Amount, Country, TransactionSuccessful FROM trans_log"
SCAN_P2P_BATCH_SQL = "SELECT batch_id, row_idx, EventTime, UserID, RecipientID, Amount, Currency, memo FROM p2p_batch"


def split_summary_by_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, fraud and cold starts of each period per currency, to see which currency drifts."""
    p2p = load_p2p_log(spark, tables_dir)
    return splits.split_summary_by_currency(p2p, splits.split_boundaries(p2p))


def pair_first_seen_job(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """When each sender first paid each recipient before ``as_of`` (the test period's start), to explain first-time-pair alerts."""
    p2p = load_p2p_log(spark, tables_dir)
    history = splits.before(p2p, as_of or splits.split_boundaries(p2p).test_start)
    return history.groupBy("UserID", "RecipientID").agg(F.min("EventTime").alias("first_seen"))


PAIR_FIRST_SEEN_SQL = f"""
WITH {SPLIT_POSITIONS_SQL}
SELECT UserID, RecipientID, min(EventTime) AS first_seen
FROM p2p_log, boundaries b WHERE p2p_log.EventTime < b.test_start GROUP BY UserID, RecipientID
"""

SPLIT_SUMMARY_SQL = f"""
WITH {SPLIT_POSITIONS_SQL},
periods AS (
    SELECT 'warmup' AS period, NULL::TIMESTAMP AS first, history_end AS next FROM boundaries
    UNION ALL SELECT 'model_train', history_end, validation_start FROM boundaries
    UNION ALL SELECT 'validation', validation_start, test_start FROM boundaries
    UNION ALL SELECT 'test', test_start, NULL FROM boundaries
),
first_sent AS (SELECT UserID, min(EventTime) AS since FROM p2p_log GROUP BY UserID),
first_received AS (SELECT RecipientID, min(EventTime) AS since FROM p2p_log GROUP BY RecipientID),
transfers AS (
    SELECT period, count(*) AS p2p_rows, count(*) FILTER (IsFraud = 1) AS fraud_rows,
           CASE WHEN period <> 'warmup' THEN count(*) FILTER (s.since >= first) END AS unseen_senders,
           CASE WHEN period <> 'warmup' THEN count(*) FILTER (r.since >= first) END AS unseen_recipients
    FROM periods JOIN p2p_log p ON (first IS NULL OR p.EventTime >= first) AND (next IS NULL OR p.EventTime < next)
    JOIN first_sent s ON s.UserID = p.UserID JOIN first_received r ON r.RecipientID = p.RecipientID
    GROUP BY period
)
SELECT period, coalesce(p2p_rows, 0) AS p2p_rows, coalesce(fraud_rows, 0) AS fraud_rows,
       (SELECT count(*) FROM trans_log t WHERE (first IS NULL OR t.EventTime >= first) AND (next IS NULL OR t.EventTime < next)) AS trans_rows,
       CASE WHEN first IS NOT NULL THEN (SELECT count(*) FROM p2p_log h WHERE h.EventTime < first) END AS history_p2p_rows,
       CASE WHEN first IS NOT NULL THEN (SELECT count(*) FROM trans_log h WHERE h.EventTime < first) END AS history_trans_rows,
       CASE WHEN first IS NOT NULL THEN coalesce(unseen_senders, 0) END AS unseen_senders,
       CASE WHEN first IS NOT NULL THEN coalesce(unseen_recipients, 0) END AS unseen_recipients
FROM periods LEFT JOIN transfers USING (period)
"""
