"""Per-entity summaries of earlier history: sender, recipient, payer and directed pair.

Each profile is one ``groupBy`` over the history rows.  Spark aggregates
partially on every executor before the shuffle, so a sender holding a third of
all rows costs no more than any other key.  Distinct counts are planned as a
pre-aggregation on (key, value) followed by a count per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _std(col: str):
    # Sample standard deviation; a single row has none, which the profile reports as 0.
    return F.coalesce(F.stddev_samp(col), F.lit(0.0))


def sender_profile(p2p_history: DataFrame) -> DataFrame:
    """Count, mean, sum and spread of each sender's earlier amounts, and distinct recipients."""
    return p2p_history.groupBy("UserID").agg(
        F.count(F.lit(1)).alias("sender_p2p_count"),
        F.avg("Amount").alias("sender_p2p_mean"),
        F.sum("Amount").alias("sender_p2p_sum"),
        _std("Amount").alias("sender_p2p_std"),
        F.count_distinct("RecipientID").alias("sender_unique_recipients"),
    )


def approx_sender_profile(p2p_history: DataFrame, log_registers: int = 13) -> DataFrame:
    """Sender profile with a sketched count of distinct recipients.

    The moments stay exact.  The sketch lists the first few hundred recipients of a sender by their
    hashes, so small counts are as good as exact and cost little memory.  Only busier senders get
    2 ** ``log_registers`` registers (8 KB), with a standard error of about 1%.  No (sender, recipient)
    pair is shuffled.  The estimate is never reported below 1.
    """
    recipients = F.hll_sketch_estimate(F.hll_sketch_agg("RecipientID", log_registers))
    return p2p_history.groupBy("UserID").agg(
        F.count(F.lit(1)).alias("sender_p2p_count"),
        F.avg("Amount").alias("sender_p2p_mean"),
        F.sum("Amount").alias("sender_p2p_sum"),
        _std("Amount").alias("sender_p2p_std"),
        F.greatest(recipients, F.lit(1)).cast("long").alias("sender_unique_recipients_approx"),
    )


def recipient_profile(p2p_history: DataFrame) -> DataFrame:
    """Count, mean, sum and spread of each recipient's incoming amounts, and distinct senders."""
    return p2p_history.groupBy("RecipientID").agg(
        F.count(F.lit(1)).alias("recipient_p2p_count"),
        F.avg("Amount").alias("recipient_p2p_mean"),
        F.sum("Amount").alias("recipient_p2p_sum"),
        _std("Amount").alias("recipient_p2p_std"),
        F.count_distinct("UserID").alias("recipient_unique_senders"),
    )


def transaction_profile(trans_history: DataFrame) -> DataFrame:
    """Each payer's merchant payments: count, amounts, distinct merchants, success rate, countries.

    Failed payments count.  Countries are distinct as stored, so case and space
    variants are separate values and 'NA' is a country.
    """
    return trans_history.groupBy("UserID").agg(
        F.count(F.lit(1)).alias("sender_trans_count"),
        F.avg("Amount").alias("sender_trans_mean"),
        F.sum("Amount").alias("sender_trans_sum"),
        _std("Amount").alias("sender_trans_std"),
        F.count_distinct("MerchantID").alias("sender_unique_merchant"),
        F.avg(F.col("TransactionSuccessful").cast("double")).alias("trans_success_rate"),
        F.count_distinct("Country").alias("trans_unique_countries"),
    )


def pair_counts(p2p_history: DataFrame) -> DataFrame:
    """Number of earlier transfers per directed (sender, recipient) pair."""
    return p2p_history.groupBy("UserID", "RecipientID").agg(F.count(F.lit(1)).alias("pairs_p2p_count"))
