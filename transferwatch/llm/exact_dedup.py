"""Exact deduplication: group by a 128-bit content hash, keep the smallest id, compare bytes.

Everything runs in DataFrame functions.  Copies are aggregated on each executor
before they are shuffled, so a text with millions of copies costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.llm.common import WHITE_SPACE, read_table, split_join, stored, unused_name


def normal_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def md5_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = md5_128) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), which row of its equal texts stays.

    Texts are equal when their ``normal_text`` is equal byte by byte; null counts
    as empty.  Returns ``doc_id``, ``keep_id`` (the smallest id of the group; null
    only if no row of the group has an id), ``group_size``, ``kept`` and
    ``text_sha256``.  Rows that repeat an id with the same text are all ``kept``;
    `drop_exact_duplicates` leaves one of them.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", normal_text(F.col("text")).alias("body")).withColumn("hash", content_hash(F.col("body")))
    groups = stored(
        texts.groupBy("hash").agg(
            F.min("doc_id").alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
            (F.min("body") == F.max("body")).alias("same_bytes"),
        ),
        "exact_groups",
    )
    rows = texts.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    found = split_join(rows, groups.filter("same_bytes").drop("same_bytes"), "hash")
    clashes = groups.filter("not same_bytes").select("hash")
    if not clashes.isEmpty():
        # Different texts share a hash: these few groups are divided by the texts themselves.
        mixed = texts.join(clashes, "hash", "left_semi")
        classes = mixed.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        apart = mixed.join(classes, ["hash", "body"]).withColumn("text_sha256", F.sha2("body", 256))
        found = found.unionByName(apart.drop("body"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each different text.

    Of rows that repeat both id and text, any one stays.
    """
    kept = exact_duplicates(docs).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_hash")
    ).distinct()
    own = unused_name(docs, "text_hash")
    hashed = docs.withColumn(own, F.sha2(normal_text(F.col("text")), 256)).dropDuplicates(["doc_id", own])
    return hashed.join(
        kept, hashed["doc_id"].eqNullSafe(kept["kept_id"]) & (hashed[own] == kept["kept_hash"]), "left_semi"
    ).drop(own)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
