"""Joins of rows to profiles when one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_profile(rows: DataFrame, profile: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join whose hot keys Spark can split at run time.

    A profile that an aggregation has dealt out by its keys would not be shuffled again, and then
    adaptive execution can split neither side.  A further join key makes Spark shuffle both.  It is
    always 0, which Spark can't know beforehand, so that it takes no room in the shuffled rows.
    """
    extra = "_key_hash"
    keyed = F.pmod(F.xxhash64(*keys), F.lit(1))
    return rows.withColumn(extra, keyed).join(profile.withColumn(extra, keyed), [*keys, extra], how).drop(extra)
