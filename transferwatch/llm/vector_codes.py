"""Vectors compressed to a byte for each part: codebooks by k-means in exact integers, over metric trees.

A vector is cut into equal parts, and each part position has a codebook.  Assigning parts to their
nearest entries is the work of k-means.  Here every shard of vectors builds one metric tree for each
position, once: an anchors hierarchy, whose balls know the sum and count of their parts.  A round hands
the root all entries as candidates.  A ball drops the entries that can't be nearest to any point in it
and hands the rest on; a ball with a single entry left goes to it as a whole, without looking at its parts.

An anchors hierarchy grows from the middle: about sqrt(n) anchors each own the points nearest to
them, pairs of anchors are merged upwards to the root, and each anchor is divided again below.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.llm.common import read_table, split_join, spread, stored

SHARD_VECTORS = 4096
LEAF = 32
SCALE = 256
# Integers below 2**25 in a part keep squared distances exact in double precision.
LARGEST = 2.0**17


@dataclass
class Ball:
    """Points ``rows`` within ``radius`` of ``center``, with their number, their sum and two smaller balls (or none)."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    total: np.ndarray
    count: int
    halves: tuple = ()


def _ball(x: np.ndarray, counts: np.ndarray, rows: np.ndarray, halves: tuple = ()) -> Ball:
    if halves:
        total, count = halves[0].total + halves[1].total, halves[0].count + halves[1].count
    else:
        total, count = counts[rows] @ x[rows], int(counts[rows].sum())
    center = total / count
    return Ball(rows, center, math.sqrt(((x[rows] - center) ** 2).sum(axis=1).max()), total, count, halves)


def _anchors(x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` dealt to about sqrt(n) anchors, each row to its nearest; fewer if all points are anchors already."""
    points = x[rows]
    owner = np.zeros(len(rows), dtype=int)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    anchors = points[:1]
    while len(anchors) < math.isqrt(len(rows)) + 1 and distance.max() > 0:
        new = points[distance.argmax()]
        apart = np.sqrt(((anchors - new) ** 2).sum(axis=1))
        # Only points farther from their anchor than half its distance to the new one can be nearer to the new one.
        open_ = np.flatnonzero(distance > apart[owner] / 2)
        found = np.sqrt(((points[open_] - new) ** 2).sum(axis=1))
        moved = open_[found < distance[open_]]
        distance[moved], owner[moved] = found[found < distance[open_]], len(anchors)
        anchors = np.vstack([anchors, new])
    return [part for part in (rows[owner == a] for a in range(len(anchors))) if len(part)]


def build_tree(x: np.ndarray, counts: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """The metric tree of distinct points ``x``, of which each stands for ``counts`` parts."""
    rows = np.arange(len(x)) if rows is None else rows
    if len(rows) <= LEAF:
        return _ball(x, counts, rows)
    balls = [build_tree(x, counts, part) for part in _anchors(x, rows)]
    centers, radii = np.array([b.center for b in balls]), np.array([b.radius for b in balls])

    def sizes(i: int) -> np.ndarray:
        """Radius of the ball that would hold ball ``i`` and each other one."""
        size = (np.sqrt(((centers - centers[i]) ** 2).sum(axis=1)) + radii + radii[i]) / 2
        size[i] = np.inf
        return size

    merged = np.array([sizes(i) for i in range(len(balls))])
    for _ in range(len(balls) - 1):
        i, j = divmod(int(merged.argmin()), len(balls))
        balls[i] = _ball(x, counts, np.concatenate([balls[i].rows, balls[j].rows]), (balls[i], balls[j]))
        centers[i], radii[i], radii[j] = balls[i].center, balls[i].radius, np.inf
        merged[i] = merged[:, i] = sizes(i)
        merged[j] = merged[:, j] = np.inf
    return balls[i]


def assign(tree: Ball, x: np.ndarray, counts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point (ties to the lower one), and the sum and number of each entry's parts."""
    owner = np.empty(len(x), dtype=int)
    sums, numbers = np.zeros(entries.shape), np.zeros(len(entries), dtype=int)
    stack = [(tree, np.arange(len(entries)))]
    while stack:
        ball, left = stack.pop()
        distance = ((entries[left] - ball.center) ** 2).sum(axis=1)
        best = distance.argmin()
        # How much farther an entry is than the best one changes by at most 2 x radius x their distance within the ball.
        reach = 2 * ball.radius * np.sqrt(((entries[left] - entries[left[best]]) ** 2).sum(axis=1))
        left = left[distance - distance[best] <= reach + 1e-9 * (distance + 1)]
        if len(left) == 1:
            owner[ball.rows] = left[0]
            sums[left[0]] += ball.total
            numbers[left[0]] += ball.count
        elif ball.halves:
            stack.extend((half, left) for half in ball.halves)
        else:
            rows = ball.rows
            nearest = left[((x[rows, None] - entries[left]) ** 2).sum(axis=2).argmin(axis=1)]
            owner[rows] = nearest
            np.add.at(sums, nearest, x[rows] * counts[rows, None])
            np.add.at(numbers, nearest, counts[rows])
    return owner, sums, numbers


def _shards(rows: DataFrame, parts: int) -> DataFrame:
    """One row for each shard of vectors: their ids and labels, and a tree for every part position."""
    shards = max(1, -(-rows.count() // SHARD_VECTORS))

    def plant(part: pd.DataFrame) -> pd.DataFrame:
        whole = np.floor(np.stack(part["embedding"].to_numpy()) * SCALE)
        trees = []
        for x in np.split(whole, parts, axis=1):
            x, place, counts = np.unique(x, axis=0, return_inverse=True, return_counts=True)
            trees.append((build_tree(x, counts), x, counts, place.ravel()))
        return pd.DataFrame({"shard": [pickle.dumps((part[["vec_id", "label"]], trees))]})

    return stored(rows.groupBy(spread(shards)).applyInPandas(plant, "shard binary"), "vector_trees")


def _refined(shards: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry of ``books`` (position, entry, component) moved to the middle of its parts, rounded down."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["shard"]:
                found = [assign(*tree[:3], book)[1:] for tree, book in zip(pickle.loads(shard)[1], books)]
                sums, numbers = (np.array(x) for x in zip(*found))
                place = np.indices(books.shape).reshape(3, -1)
                yield pd.DataFrame({
                    "part": place[0], "entry": place[1], "component": place[2], "total": sums.ravel().astype(np.int64),
                    "number": np.repeat(numbers.ravel(), books.shape[2]),
                }).query("number > 0")

    sums = shards.mapInPandas(gather, "part int, entry int, component int, total long, number long")
    means = sums.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("number").alias("number")).toPandas()
    books = books.copy()
    books[means["part"], means["entry"], means["component"]] = means["total"] // means["number"]
    return books


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``): two hexadecimal digits for each of ``parts`` parts.

    Components count in steps of 1/256, rounded down.  Codebooks start as the vectors of the smallest ids, and all are
    improved ``rounds`` times.  Returns ``vec_id``, ``code``, ``error`` (squared distance to the coded vector),
    ``label_error`` (its sum over the label; null is a label of its own) and ``codebooks_sha256``.  ``entries`` is at most 256.
    Vectors that are null or hold null or non-finite components take no part and get no row, nor do those with
    components of 131,072 or more, with a length that ``parts`` doesn't divide, or with another length than most.
    Repeated rows count each.  A table without rows gives none.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), values.alias("embedding"))
    rows = rows.filter(~F.coalesce(odd, F.lit(True))).withColumn("dims", F.size("embedding")).filter((F.col("dims") > 0) & (F.col("dims") % parts == 0))
    usual = rows.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    rows = rows.filter(F.col("dims") == usual["dims"])
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    books = np.floor(np.array([r["embedding"] for r in first]) * SCALE).reshape(len(first), parts, -1).transpose(1, 0, 2)

    shards = _shards(rows, parts)
    for _ in range(rounds):
        books = _refined(shards, books)
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["shard"]:
                out, trees = pickle.loads(shard)
                codes, errors = [], 0
                for (tree, x, counts, place), book in zip(trees, books):
                    owner = assign(tree, x, counts, book)[0]
                    codes.append(owner[place])
                    errors = errors + ((x - book[owner]) ** 2).sum(axis=1)[place]
                codes = np.array(codes, dtype=np.uint8).T
                yield out.assign(code=[row.tobytes().hex() for row in codes], error=errors.astype(np.int64))

    coded = stored(shards.mapInPandas(encode, "vec_id long, label string, code string, error long"), "vector_codes")
    coded = coded.withColumn("key", F.to_json(F.struct("label")))  # a null label has a text, too
    sums = coded.groupBy("key").agg(F.sum("error").alias("label_error"))
    return split_join(coded, sums, "key").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compress_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` as codes of 16 bytes, with 64 codebook entries for each part."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
