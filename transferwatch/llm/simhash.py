"""Near-duplicate detection with SimHash fingerprints searched in BK-trees.

1. Each text gets a 64-bit fingerprint: the majority of the bits of its
   shingles' hashes.
2. Two fingerprints at most ``radius`` bits apart agree on at least two of
   ``radius`` + 2 bit blocks, so every pair of blocks deals the distinct
   fingerprints out into small shards that together hold every link.
3. Each shard is searched through a BK-tree: children are keyed by their Hamming
   distance to the parent, and a search follows only the edges within the radius.
   A shard returns only links that join groups not yet joined.
4. Connected components over those links give the groups.

Shard trees are built where their fingerprints were shuffled to, because what
would be broadcast grows with the corpus.  A shard over ``shard_size`` is cut into
parts, and each pair of parts is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.llm.common import read_table, split_join, stored, whole_runs
from transferwatch.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARD_SIZE = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, A-Z as a-z.

    A bit is set if it is set in over half of the shingles' hashes.  A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[i:j], 42) for i, j in zip(starts[:n].tolist(), ends[last:].tolist())), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        bits = np.unpackbits(hashes[at : at + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``code`` (the fingerprint as a signed 64-bit integer) and ``row_hash`` (see `_row_hash`) for each row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes), batch["row_hash"]], ["doc_id", "code", "row_hash"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _row_hash(docs).alias("row_hash"))
    return slim.mapInArrow(scan, "doc_id long, code long, row_hash long")


def _row_hash(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, because an id may repeat with another text."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def _block_keys(radius: int) -> Column:
    """For each pair of the ``radius`` + 2 bit blocks: the pair's number and the bits in it."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return F.array(*(
        F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(signed(a | b)))) for i, (a, b) in enumerate(combinations(masks, 2))
    ))


class _Groups:
    """Union-find over positions of an array; keeps the links that joined two groups."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)
        self.links: list[np.ndarray] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while (apart := self.root[a] != self.root[b]).any():
            a, b = a[apart], b[apart]
            high, low = np.maximum(self.root[a], self.root[b]), np.minimum(self.root[a], self.root[b])
            child, first = np.unique(high, return_index=True)
            self.links.append(np.stack([a[first], b[first]]))
            self.root[child] = low[first]
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def plant_trees(shards: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A BK-tree for each run of equal ``shards``, every fingerprint a node: the root of each row's tree, and all edges.

    The child of node ``n`` at ``d`` bits stands at ``n * (65 + 2 * radius) + radius + d``; where there
    is none stands the number of rows.  A node comes before all nodes below it.
    """
    width, rows = 65 + 2 * radius, np.arange(len(codes))
    children = np.full(len(codes) * width, len(codes), np.int32)
    key, roots = shards, None
    while len(rows):  # one level of all trees: the first row of each group is its node, the others go on below it
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        node = np.repeat(rows[first], np.diff(first, append=len(rows)))
        if roots is None:
            roots = node
        else:
            children[key[first]] = rows[first]
        rows, node = rows[rows != node], node[rows != node]
        key = node * width + radius + np.bitwise_count(codes[rows] ^ codes[node])
        order = np.argsort(key, kind="stable")
        rows, key = rows[order], key[order]
    return roots, children


def bk_links(shards: np.ndarray, codes: np.ndarray, radius: int, block: int = 1 << 15) -> np.ndarray:
    """Links (two rows of positions) that join all ``codes`` of a shard within ``radius`` bits; ``shards`` is sorted.

    Every fingerprint searches the tree of its shard, many at a time: from a node it follows only the edges
    that differ from its own distance to the node by ``radius`` at most.  Each pair is met once, by its later row.
    """
    if not len(codes):
        return np.empty((2, 0), np.int64)
    roots, children = plant_trees(shards, codes, radius)
    groups, rows = _Groups(len(codes)), np.arange(len(codes))
    todo = [(rows[roots < rows], roots[roots < rows])]
    while todo:
        who, node = todo.pop()
        if len(who) > block:
            todo += [(who[block:], node[block:]), (who[:block], node[:block])]
            continue
        distance = np.bitwise_count(codes[who] ^ codes[node])
        near = distance <= radius
        groups.join(who[near], node[near])
        edge = node * (65 + 2 * radius) + distance
        below = [children[edge + step] for step in range(2 * radius + 1)]
        earlier = [np.flatnonzero(child < who) for child in below]
        if any(map(len, earlier)):
            todo.append((np.concatenate([who[i] for i in earlier]), np.concatenate([child[i] for child, i in zip(below, earlier)]).astype(np.int64)))
    return np.concatenate([np.empty((2, 0), np.int64), *groups.links], axis=1)


def _search(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "shard"):
            ids = table["first_id"].to_numpy()
            i, j = bk_links(table["shard"].to_numpy(), table["code"].to_numpy().view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], ["a", "b"])

    return search


def near_links(codes: DataFrame, radius: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that join all ``first_id`` whose distinct ``code`` lie within ``radius`` bits."""
    keyed = codes.select("code", "first_id", F.explode(_block_keys(radius)).alias("key"))
    large = stored(
        keyed.groupBy("key").count().filter(F.col("count") > shard_size)
        .select("key", F.ceil(F.col("count") / shard_size).cast("int").alias("parts")),
        "large_shards",
    )
    if large.isEmpty():
        placed = keyed.withColumnRenamed("key", "shard")
    else:
        # Part p of a large shard meets every part q in the shard (p, q).
        cut = split_join(keyed, large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        cut = cut.withColumn("own", F.pmod(F.xxhash64("code"), F.col("parts")).cast("int"))
        cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        placed = cut.select("code", "first_id", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("shard"))
    sorted_shards = placed.repartition("shard").sortWithinPartitions("shard")
    return sorted_shards.select("shard", "code", "first_id").mapInArrow(_search(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    Two texts are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links.  Null and empty texts have
    fingerprint 0 and are linked like any other.  A row without an id gets a fingerprint
    but founds no group.  An empty table gives no rows.
    """
    return _grouped(docs, shingle_words, radius, shard_size).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _grouped(docs: DataFrame, shingle_words: int, radius: int, shard_size: int) -> DataFrame:
    """`fingerprints` with the ``component_id`` of each row."""
    codes = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(codes.groupBy("code").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    components = connected_components(near_links(firsts.filter("first_id is not null"), radius, shard_size))
    groups = firsts.join(components, firsts["first_id"] == components["node"], "left").select(
        "code", F.coalesce("component", "first_id").alias("component_id")
    )
    return split_join(codes, groups, "code")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay: of each group, the document with the smallest id.  Rows without an id stay."""
    dropped = _grouped(docs, shingle_words, radius, SHARD_SIZE).filter("doc_id != component_id").select(F.col("row_hash").alias("_dropped"))
    return docs.join(dropped, _row_hash(docs) == dropped["_dropped"], "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
