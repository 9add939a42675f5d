"""Nearest neighbours of query vectors with vantage-point trees, one per shard.

A tree splits its vectors by their distance to a vantage point: the nearer half inside, the rest
outside.  By the triangle inequality a side can be skipped when the query lies farther from the
border than its worst neighbour so far.  ``relax`` above one skips more and may miss neighbours;
one searches exactly.

The same inequality rules out whole shards.  Every vector lies in the cell of its nearest pivot, and
a cell is cut into shards of bounded size.  A query first searches its own cell; of the others it
visits only those that reach within the distance of its worst neighbour so far.  On vectors that
form clusters most cells are skipped; on evenly spread ones of many dimensions hardly any.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transferwatch.llm.common import read_table, spread, stored

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
MAX_PIVOTS = 1024
LEAF = 64


def build_tree(vectors: np.ndarray, at: np.ndarray | None = None) -> tuple:
    """(positions,) for a leaf, else (vantage position, border, inside, outside)."""
    at = np.arange(len(vectors)) if at is None else at
    if len(at) <= LEAF:
        return (at,)
    distance = distances(vectors[at[:1]], vectors[at])[0]
    border = float(np.median(distance))
    inside = distance < border
    if not inside.any():  # at least half of the vectors equal the vantage point
        inside = distance <= border
        if inside.all():
            return (at,)
    return int(at[0]), border, build_tree(vectors, at[inside]), build_tree(vectors, at[~inside])


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((queries[:, None, :] - vectors[None, :, :]) ** 2).sum(axis=2))


def search_tree(tree: tuple, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0, within: np.ndarray | float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances (queries, k) of the nearest vectors, ties to the smaller id; unused places have infinite distance.

    All queries walk the tree together; each goes first to the side it lies in.  Neighbours farther
    than ``within`` (for each query) aren't looked for.
    """
    within = np.broadcast_to(within, len(queries))
    best = np.full((len(queries), k), np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def walk(node: tuple, who: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 1:
            for start in range(0, len(node[0]), 256):
                at = node[0][start : start + 256]
                for part in np.array_split(who, -(-len(who) // 128)):
                    found = distances(queries[part], vectors[at])
                    found[query_ids[part][:, None] == ids[at][None, :]] = np.inf
                    found = np.concatenate([best[part], found], axis=1)
                    names = np.concatenate([best_ids[part], np.broadcast_to(ids[at], (len(part), len(at)))], axis=1)
                    order = np.lexsort((names, found), axis=1)[:, :k]
                    best[part], best_ids[part] = np.take_along_axis(found, order, 1), np.take_along_axis(names, order, 1)
            return
        vantage, border, inside, outside = node
        to_border = distances(queries[who], vectors[vantage : vantage + 1])[:, 0] - border
        for near, far, own in ((inside, outside, to_border < 0), (outside, inside, to_border >= 0)):
            walk(near, who[own])
            reach = _reach(np.minimum(best[who[own], -1], within[who[own]]), relax)
            walk(far, who[own][np.abs(to_border[own]) <= reach])

    walk(tree, np.arange(len(queries)))
    return best_ids, best


def _reach(worst: np.ndarray, relax: float) -> np.ndarray:
    """How far to look for better neighbours, with a little slack, so that rounding never hides one at a border."""
    return worst / relax * (1 + 1e-9) + 1e-12


def _usable(vectors: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).filter(
        F.col("vec_id").isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists("embedding", lambda x: x != 0)
    ).withColumn("dims", F.size("embedding"))


def choose_pivots(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Up to ``count`` different vectors, chosen by the hash of their ids, by number of dimensions."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).collect()
    by_dims: dict[int, set] = {}
    for row in chosen:
        by_dims.setdefault(row.dims, set()).add(tuple(row.embedding))
    return {dims: np.array(sorted(found)) for dims, found in by_dims.items()}


def _in_cells(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``vectors`` with the ``cell`` of their nearest pivot and how far ``away`` it is; -1 where none has their length."""

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            cell, away = np.full(len(part), -1), np.zeros(len(part))
            for dims, at in part.groupby("dims").indices.items():
                if dims in pivots:
                    data, centers = np.stack(part["embedding"].to_numpy()[at]), pivots[dims]
                    cell[at] = ((centers**2).sum(axis=1) - 2 * data @ centers.T).argmin(axis=1)
                    away[at] = np.sqrt(((data - centers[cell[at]]) ** 2).sum(axis=1))
            yield part.assign(cell=cell, away=away)

    return vectors.mapInPandas(place, "vec_id long, embedding array<double>, dims int, cell int, away double")


def cells_in_reach(queries: np.ndarray, own: np.ndarray, worst: np.ndarray, pivots: np.ndarray, radii: np.ndarray, relax: float = 1.0) -> np.ndarray:
    """Whether each query (row) must visit each cell (column) beside its ``own``, given its ``worst`` neighbour so far."""
    gap = np.stack([distances(queries, pivots[i : i + 1])[:, 0] - radii[i] for i in range(len(pivots))], axis=1)
    visit = ~(gap > _reach(worst, relax)[:, None])  # a distance too large to be a number rules nothing out
    visit[:, np.isnan(radii)] = False  # empty cells
    searched = np.flatnonzero(own >= 0)
    visit[searched, own[searched]] = False
    return visit


def _search(shards: DataFrame, blocks: DataFrame, pieces: DataFrame, k: int, relax: float) -> DataFrame:
    """Every block of queries against every shard of its cell: ``query_id``, ``vec_id``, ``score``.

    A shard's tree comes first and its blocks follow as a stream, so a task holds one tree and a few blocks.
    """
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")
    asked = blocks.join(pieces, ["dims", "cell"]).select("dims", "cell", every, F.lit(1).alias("turn"), F.col("block").alias("data"))
    place = ["dims", "cell", "piece"]
    rows = shards.select(*place, F.lit(0).alias("turn"), F.col("tree").alias("data")).unionByName(asked)

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planted = tree = None
        for part in parts:
            for *shard, turn, data in part.itertuples(index=False):
                if turn == 0:
                    planted, tree = shard, pickle.loads(data)
                    continue
                if shard != planted:  # no vector was dealt to this shard
                    continue
                query_ids, wanted, within = pickle.loads(data)
                found, scores = search_tree(*tree, query_ids, wanted, k, relax, within)
                flat = pd.DataFrame({"query_id": np.repeat(query_ids, k), "vec_id": found.ravel(), "score": scores.ravel()})
                yield flat[np.isfinite(flat["score"]) & (flat["score"] <= np.repeat(within, k))]

    return rows.repartition(*place).sortWithinPartitions(*place, "turn").mapInPandas(
        search, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both ``vec_id``, ``embedding``), by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance), nearest first and ties to the
    smaller id.  A query's own id is no neighbour.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do ids that are null; vectors of another length than the query's are not compared.
    Repeated rows count once.  Other columns are ignored; empty tables give no rows.
    """
    vectors, queries = _usable(vectors), _usable(queries).distinct()
    cells = max(1, min(MAX_PIVOTS, -(-vectors.count() // shard_vectors)))
    pivots = choose_pivots(vectors, cells)
    vectors = stored(_in_cells(vectors.distinct(), pivots), "vectors")
    sizes = stored(vectors.groupBy("dims", "cell").agg(
        F.ceil(F.count(F.lit(1)) / shard_vectors).alias("pieces"), F.max("away").alias("radius")), "vector_cells")
    radii = {dims: np.full(len(found), np.nan) for dims, found in pivots.items()}
    for row in sizes.filter("cell >= 0").collect():  # at most MAX_PIVOTS
        radii[row.dims][row.cell] = row.radius
    pieces = sizes.select("dims", "cell", "pieces")

    def plant(part: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(part["embedding"].to_numpy())
        tree = pickle.dumps((build_tree(data), part["vec_id"].to_numpy(), data))
        return part[["dims", "cell", "piece"]].iloc[:1].assign(tree=[tree])

    def gather(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of queries for their own cells."""
        for part in parts:
            for (dims, cell), own in part.groupby(["dims", "cell"]):
                for start in range(0, len(own), QUERY_BLOCK):
                    some = own.iloc[start : start + QUERY_BLOCK]
                    block = (some["vec_id"].to_numpy(), np.stack(some["embedding"].to_numpy()), np.full(len(some), np.inf))
                    yield pd.DataFrame({"dims": [dims], "cell": [cell], "block": [pickle.dumps(block)]})

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of queries for the other cells in their reach."""
        for part in parts:
            for dims, same in part.groupby("dims"):
                for start in range(0, len(same) if dims in pivots else 0, QUERY_BLOCK):
                    some = same.iloc[start : start + QUERY_BLOCK]
                    ids, data, worst = some["vec_id"].to_numpy(), np.stack(some["embedding"].to_numpy()), some["worst"].to_numpy()
                    visit = cells_in_reach(data, some["cell"].to_numpy(), worst, pivots[dims], radii[dims], relax)
                    for cell in np.flatnonzero(visit.any(axis=0)):
                        who = visit[:, cell]
                        yield pd.DataFrame({"dims": [dims], "cell": [cell], "block": [pickle.dumps((ids[who], data[who], worst[who]))]})

    share = spread(F.col("pieces"))
    shards = stored(vectors.join(pieces, ["dims", "cell"]).withColumn("piece", share).groupBy("dims", "cell", "piece").applyInPandas(
        plant, "dims int, cell int, piece long, tree binary"), "vector_trees")
    queries = stored(_in_cells(queries, pivots), "queries")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    block = "dims int, cell int, block binary"
    near = _search(shards, queries.mapInPandas(gather, block), pieces, k, relax).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    near = stored(near.drop("rank"), "near_vectors")
    worst = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.max("score")).alias("worst"))
    open_ = queries.join(worst, queries["vec_id"] == worst["query_id"], "left").select(
        "vec_id", "embedding", "dims", "cell", F.coalesce("worst", F.lit(float("inf"))).alias("worst"))
    found = near.unionByName(_search(shards, open_.mapInPandas(send, block), pieces, k, relax))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest of all ``embeddings`` for every hundredth of them, found exactly."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(table, table.filter("vec_id % 100 = 0"))
