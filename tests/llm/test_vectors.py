"""Near-duplicate vectors and vector codes against brute force, on small made-up vectors."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest

from transferwatch.llm import vector_codes, vector_dedup

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def made_up_vectors(seed=3, dims=16):
    """Close groups, copies, multiples, ties and vectors that can't be compared; ids in no order."""
    draw = np.random.default_rng(seed)
    centers = draw.normal(size=(12, dims))
    rows = [(c + draw.normal(size=dims) * spread, n % 3) for n, c in enumerate(centers) for spread in (0, 0, 0.02, 0.05, 0.1, 0.12, 0.15)]
    rows += [(2 * centers[0], 0), (-centers[0], 0), (centers[1], None), (centers[2], 0), (centers[2] * 1e-200, 2), (centers[2] * 1e100, 2)]
    odd = [(None, 1), ([0.0] * dims, 1), ([float("nan")] * dims, 1), ([float("inf")] + [1.0] * (dims - 1), 1), ([None] * dims, 1), ([], 1), ([1.0, 2.0], 1)]
    ids = draw.permutation(len(rows) + len(odd)) * 7
    vectors = [(None if v is None else list(map(lambda x: None if x is None else float(x), v)), label) for v, label in rows + odd]
    return [(int(i), v, label, "x") for i, (v, label) in zip(ids, vectors)]


def usable(v):
    return v and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("sizes", [(4096, 2048), (9, 5)])
def test_close_vectors_are_linked(spark, monkeypatch, sizes):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", sizes[0])
    monkeypatch.setattr(vector_dedup, "BLOCK", sizes[1])
    rows = made_up_vectors()
    links = {r[0]: set() for r in rows}
    for (i, v, a, _), (j, w, b, _) in itertools.combinations(rows, 2):
        if a == b and a is not None and usable(v) and usable(w) and any(v) and any(w) and len(v) == len(w):
            v, w = np.array(v) / np.abs(v).max(), np.array(w) / np.abs(w).max()
            if v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= 0.98:
                links[i].add(j), links[j].add(i)
    assert 20 < sum(map(len, links.values()))

    def component(i):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (len(links[i]), component(i), component(i) == i) for i in links}


def test_vectors_spread_evenly_are_copied_once_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 100)
    monkeypatch.setattr(vector_dedup, "BLOCK", 100)
    spread = np.random.default_rng(1).normal(size=(1000, 64))
    nodes = spark.createDataFrame([("a", i, 1, list(map(float, v))) for i, v in enumerate(spread)], "label string, node long, copies long, embedding array<double>")
    # All of the 10 cells are within reach of each other, so every vector meets about 10 blocks.
    assert vector_dedup._meetings(vector_dedup._cells(nodes, 0.2)).count() < 25 * 1000


def test_tables_without_usable_vectors(spark):
    rows = spark.createDataFrame([(5, None, 1, "x"), (None, [1.0] * 16, 1, "x")], SCHEMA)
    assert {tuple(r) for r in vector_dedup.near_vectors(rows).collect()} == {(5, 0, 5, True), (None, 0, None, True)}
    assert vector_dedup.near_vectors(rows.limit(0)).isEmpty()
    assert vector_codes.compress_vectors(rows.filter("vec_id = 5")).isEmpty()
    assert [r.code for r in vector_codes.compress_vectors(rows).collect()] == ["00" * 16]


@pytest.mark.parametrize("shard", [4096, 20])
def test_codes_equal_plain_k_means(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_codes, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_codes, "LEAF", 3)
    rows = [r for r in made_up_vectors(dims=32) if r[1] is None or all(abs(x or 0) < 1e6 or not np.isfinite(x) for x in r[1])]
    rows += [(1000 + i, [float(x) for x in np.random.default_rng(i).integers(-2, 3, 32) / 256], i % 2, "x") for i in range(60)]  # many ties
    kept = sorted((i, v, label) for i, v, label, _ in rows if usable(v) and len(v) == 32)
    x = np.floor(np.array([v for _, v, _ in kept]) * 256).astype(np.int64).reshape(len(kept), 8, 4)
    books = x[:10].copy()
    for last in (False, False, True):
        distance = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=1)
        if not last:
            for p, e in itertools.product(range(8), range(10)):
                if (code[:, p] == e).any():
                    books[e, p] = x[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    error = distance.min(axis=1).sum(axis=1)
    by_label = {}
    for (_, _, label), e in zip(kept, error):
        by_label[label] = by_label.get(label, 0) + int(e)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    expected = {(i, bytes(c.tolist()).hex(), int(e), by_label[label], digest) for (i, _, label), c, e in zip(kept, code, error)}
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=8, entries=10)
    assert {tuple(r) for r in got.collect()} == expected


def test_a_ball_owned_by_one_entry_is_taken_whole():
    x = np.concatenate([np.random.default_rng(1).normal(size=(500, 2)) + c for c in ((0, 0), (100, 0))])
    counts = np.ones(len(x), dtype=int)
    tree = vector_codes.build_tree(x, counts)
    unread = np.full_like(x, np.nan)  # balls that belong to one entry never look at their points
    owner, sums, numbers = vector_codes.assign(tree, unread, counts, np.array([[0.0, 0.0], [100.0, 0.0]]))
    assert numbers.tolist() == [500, 500] and (owner == np.repeat([0, 1], 500)).all()
    assert np.allclose(sums, [x[:500].sum(axis=0), x[500:].sum(axis=0)])
