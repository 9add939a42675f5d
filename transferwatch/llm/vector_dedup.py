"""Groups of vectors that point almost the same way: an exact range join among vectors of one label.

On unit vectors, a cosine of at least ``s`` is a distance of at most ``r = sqrt(2 - 2 s)``.  Each label
gets pivots, and every vector belongs to the cell of its nearest pivot.  If a vector has its partner in
another cell, the triangle inequality says that its distance to that cell's pivot is at most 2 r above
the distance to its own, so a copy of the vector goes there.  Then every cell finds its links alone.

Cells are compared in blocks of bounded size.  Copies from other cells meet only the cell's own vectors, never
each other.  A pair of blocks reports, for each of its vectors, how many links it has and one link towards its
group, never all pairs.  Equal vectors are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from transferwatch.llm.common import read_table, split_join, stored
from transferwatch.llm.components import connected_components

# Vectors that a pivot is meant for, the most pivots of a label, and vectors compared with as many others in one task.
CELL_VECTORS = 4096
MAX_PIVOTS = 256
BLOCK = 4096


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that can link, with ``label`` as text and two hashes that tell their vectors apart."""
    values = F.col("embedding")
    if vectors.schema["embedding"].dataType != ArrayType(FloatType()):  # single precision takes half the room
        values = values.cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), values.alias("embedding"))
    usable = usable.filter("vec_id is not null and label is not null").filter(~F.coalesce(odd, F.lit(True)) & F.exists("embedding", lambda x: x != 0))
    # Only vectors of equal length can link.
    label = F.concat_ws(":", F.size("embedding"), "label")
    return usable.withColumns({"label": label, "hash": F.xxhash64("embedding"), "hash2": F.xxhash64(F.lit(1), "embedding")})


def _unit(embeddings: pd.Series) -> np.ndarray:
    x = np.stack(embeddings.to_numpy()).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very large and very small components in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cells(nodes: DataFrame, radius: float) -> DataFrame:
    """Every vector in its own cell (``home``) and in each earlier cell that may hold a partner."""
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("label", F.ceil(F.col("n") / CELL_VECTORS).alias("shares"))
    dealt = split_join(nodes, sizes, "label").withColumn("share", F.pmod(F.xxhash64("node"), "shares"))
    # A pivot is a random vector of each share, or of several shares once there are many.
    pivots = dealt.groupBy("label", "shares", F.pmod("share", F.lit(MAX_PIVOTS)).alias("cell")).agg(
        F.min_by("embedding", F.struct(F.xxhash64(F.lit(2), "node"), "node")).alias("embedding")
    )
    pivots = pivots.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))

    def place(vectors: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame(columns=["label", "node", "copies", "embedding", "cell", "home"])
        pivots = pivots.sort_values("cell")
        distance = np.sqrt(np.maximum(2 - 2 * _unit(vectors["embedding"]) @ _unit(pivots["embedding"]).T, 0))
        own = distance.argmin(axis=1)
        # A little slack, so that rounding never hides a partner.  Of two cells, the earlier one compares.
        near = distance <= distance.min(axis=1, keepdims=True) + 2 * radius + 1e-6
        near &= np.arange(len(pivots)) <= own[:, None]
        row, cell = np.nonzero(near)
        out = vectors[["label", "node", "copies", "embedding"]].iloc[row]
        return out.assign(cell=cell, home=cell == own[row])

    vectors = dealt.select("label", "share", "node", "copies", "embedding")
    pivots = stored(pivots.select("label", "share", "cell", "embedding"), "vectors")
    schema = vectors.drop("share").schema.add("cell", "long").add("home", "boolean")
    return vectors.groupBy("label", "share").cogroup(pivots.groupBy("label", "share")).applyInPandas(place, schema)


def _meetings(cells: DataFrame) -> DataFrame:
    """Copies of the vectors for each pair of blocks (``low``, ``high``) of a cell that is to be compared."""
    # The cell's own blocks come first.  They meet every block, blocks of copies only them.
    key = F.struct("label", "cell")
    sizes = cells.groupBy(key.alias("key")).agg(
        F.ceil(F.count_if("home") / BLOCK).alias("own"), F.ceil(F.count_if(~F.col("home")) / BLOCK).alias("guests")
    ).filter("own > 0")
    blocked = split_join(cells.withColumn("key", key), sizes, "key")
    dealt = F.xxhash64(F.lit(3), "node")
    blocked = blocked.withColumn("block", F.when(F.col("home"), F.pmod(dealt, "own")).otherwise(F.col("own") + F.pmod(dealt, F.greatest("guests", F.lit(1)))))
    last = F.when(F.col("home"), F.col("own") + F.col("guests")).otherwise(F.col("own")) - 1
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return blocked.select(
        "label", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "embedding"
    )


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each place of a symmetric link matrix, the first place of its group."""
    first = np.arange(len(linked))
    open_ = linked.any(axis=1)
    for start in range(len(linked)):
        if not open_[start]:
            continue
        edge = np.array([start])
        while len(edge):
            open_[edge] = False
            first[edge] = start
            edge = np.flatnonzero(linked[edge].any(axis=0) & open_)
    return first


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Links and groups of ``vectors`` (``vec_id``, ``embedding``, ``label``): one row for each of them.

    Two vectors link if their labels are equal and not null and their cosine is at least ``min_cosine`` (above
    -1).  ``n_links`` counts the vectors that link to one, equal ones included; ``component_id`` is the smallest id
    that links lead to, and ``kept`` says whether that is the vector's own.  Vectors that are null, zero or hold
    null or non-finite components, and rows without an id, link with nothing and are kept.  Repeated rows count
    as equal vectors.  Other columns are ignored; a table without rows gives none.
    """
    radius = math.sqrt(2 - 2 * min_cosine)
    rows = stored(_distinct_vectors(vectors), "vectors")
    content = ["label", "hash", "hash2"]
    nodes = rows.groupBy(*content).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    nodes = stored(nodes, "vectors")
    cells = stored(_cells(nodes.select("label", "node", "copies", "embedding"), radius), "vectors")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        x, copies, node = _unit(part["embedding"]), part["copies"].to_numpy(), part["node"].to_numpy()
        first = np.flatnonzero(part["block"] == part["low"])
        second = np.flatnonzero(part["block"] == part["high"])
        linked = np.zeros((len(x), len(x)), dtype=bool)
        for start in range(0, len(first), 512):
            rows = first[start : start + 512]
            linked[np.ix_(rows, second)] = x[rows] @ x[second].T >= min_cosine
        linked |= linked.T  # rounding may differ between the two halves
        np.fill_diagonal(linked, False)
        found = np.flatnonzero(linked.any(axis=1))
        links = [int(copies[linked[i]].sum()) for i in found]
        return pd.DataFrame({"a": node[_groups(linked)[found]], "b": node[found], "links": links}, columns=["a", "b", "links"])

    found = stored(_meetings(cells).groupBy("label", "cell", "low", "high").applyInPandas(compare, "a long, b long, links long"), "vectors")
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("b").alias("node")).agg(F.sum("links").alias("links"))
    linked = nodes.drop("embedding").join(links, "node", "left").join(groups, "node", "left").select(
        F.struct(*content).alias("content"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    ids = split_join(rows.select("vec_id", F.struct(*content).alias("content")), linked, "content").groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(ids, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings`` of one label: a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
