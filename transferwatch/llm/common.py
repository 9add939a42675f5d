"""What the text operators share: reading tables, storing intermediate results, whole runs of keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.sources.tables import table_path
from transferwatch.sources.workspace import stored

__all__ = ["WHITE_SPACE", "read_table", "split_join", "spread", "stored", "unused_name", "whole_runs"]

#: One or more of the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def split_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` whose hot keys Spark can split at run time.

    A side that an aggregation has already dealt out by ``key`` would not be
    shuffled again, and then neither side can be split.  The hash as a second
    key makes Spark shuffle both.
    """
    spare = f"_{key}_hash"
    return left.withColumn(spare, F.xxhash64(key)).join(
        right.withColumn(spare, F.xxhash64(key)), [key, spare], how
    ).drop(spare)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name


def spread(buckets: int | Column) -> Column:
    """A bucket from 0 to ``buckets`` - 1 by a row's place in its input, so equal rows spread too."""
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), buckets if isinstance(buckets, Column) else F.lit(buckets))


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches of rows sorted by ``key``, cut anew so that no run of equal keys is divided."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        if len(starts):
            yield pa.concat_tables([*held, table.slice(0, starts[-1])])
            held = [table.slice(starts[-1])]
        else:
            held.append(table)
    if held:
        yield pa.concat_tables(held)
