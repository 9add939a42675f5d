"""Jobs for analysts who follow up alerts and confirmed frauds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from transferwatch.operators.case_files import alert_case_files
from transferwatch.operators.trail import WINDOW, fraud_trail
from transferwatch.sources.tables import load_p2p_log, load_scored_transfers


def trace_fraud_money_job(spark: SparkSession, tables_dir: str, window: _dt.timedelta = WINDOW) -> DataFrame:
    """Confirmed frauds and every transfer that passed their money on within ``window``, with its distance in hops."""
    trail = fraud_trail(load_p2p_log(spark, tables_dir), window)
    return trail.select("row_idx", "EventTime", "UserID", "RecipientID", "Amount", "Currency", "hops")


def alert_case_files_job(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Every production alert with the earlier history of its pair, sender and recipient."""
    return alert_case_files(load_scored_transfers(spark, tables_dir), load_p2p_log(spark, tables_dir), t)


ALERT_CASE_FILES_SQL = """
WITH alerts AS (SELECT * FROM scored_transfers WHERE fraud_score >= 0.5 AND NOT isnan(fraud_score)),
pair AS (
  SELECT score_id, count(*) AS pair_transfers, min(h.EventTime) AS pair_first_seen
  FROM alerts a JOIN p2p_log h ON h.UserID = a.UserID AND h.RecipientID = a.RecipientID AND h.EventTime < a.EventTime GROUP BY score_id),
sent AS (
  SELECT score_id, count(*) AS sender_transfers, max(h.Amount) FILTER (NOT isnan(h.Amount)) AS sender_max_amount
  FROM alerts a JOIN p2p_log h ON h.UserID = a.UserID AND h.EventTime < a.EventTime GROUP BY score_id),
received AS (
  SELECT score_id, count(*) AS recipient_transfers, count(DISTINCT h.UserID) AS recipient_senders,
    count(*) FILTER (h.IsFraud = 1) AS recipient_frauds
  FROM alerts a JOIN p2p_log h ON h.RecipientID = a.RecipientID AND h.EventTime < a.EventTime GROUP BY score_id)
SELECT a.score_id, a.model_version, a.EventTime, a.UserID, a.RecipientID, a.Amount, a.fraud_score,
  coalesce(pair_transfers, 0) AS pair_transfers, pair_first_seen, coalesce(sender_transfers, 0) AS sender_transfers, sender_max_amount,
  coalesce(recipient_transfers, 0) AS recipient_transfers, coalesce(recipient_senders, 0) AS recipient_senders,
  coalesce(recipient_frauds, 0) AS recipient_frauds
FROM alerts a LEFT JOIN pair USING (score_id) LEFT JOIN sent USING (score_id) LEFT JOIN received USING (score_id)
"""
