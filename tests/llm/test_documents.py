"""The document operators against brute-force versions and exact round trips."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tests.llm.rows import SCHEMA, documents, prose, with_clashing_names
from transferwatch.llm import exact_dedup, language, license_scan, mixing, packing, simhash, substring_dedup
from transferwatch.llm.components import connected_components

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_names(documents(spark)).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("content_hash", [exact_dedup.md5_128, lambda text: F.length(text) % 3], ids=["md5", "colliding"])
def test_exact_duplicates_equal_brute_force(docs, rows, content_hash):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[_normal(text)].append(doc_id)
    expected = Counter()
    for doc_id, text in rows:
        ids = groups[_normal(text)]
        keep = min((i for i in ids if i is not None), default=None)
        expected[(doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(_normal(text).encode()).hexdigest())] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs, content_hash).collect())) == expected


def test_one_row_of_each_text_stays(docs, rows):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(_normal(r.text) for r in kept.collect()) == sorted({_normal(t) for _, t in rows})


def _simhash(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_brute_force(docs, rows):
    codes = [(i, _simhash(t)) for i, t in rows]
    group = {i: i for i, _ in codes if i is not None}
    for _ in group:
        for i, a in codes:
            for j, b in codes:
                if i is not None and j is not None and (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, f"{c:016x}") for i, c in codes)
    assert all(r.component_id == group[r.doc_id] for r in got if r.doc_id is not None)


@pytest.mark.parametrize("shard_size", [20_000, 40])
def test_close_fingerprints_are_all_linked(spark, shard_size):
    draw = np.random.default_rng(0)
    centres = draw.integers(0, 1 << 63, 60, np.uint64)
    codes = {int(c) for c in centres}
    for c in centres[:6]:  # dense clusters, and chains that leave them
        for _ in range(150):
            codes.add(int(c) ^ sum(1 << int(b) for b in draw.choice(20, 3, False)))
    codes = np.array(sorted(codes), np.uint64)
    table = spark.createDataFrame([(int(c), i) for i, c in enumerate(codes.view(np.int64))], "code long, first_id long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(table, 4, shard_size)).collect()}
    expected = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    while True:
        least = np.where(near, expected[None, :], len(codes)).min(axis=1)
        if (least == expected).all():
            break
        expected = least
    assert [found.get(i, i) for i in range(len(codes))] == expected.tolist()


def test_every_shard_is_searched_through_its_tree():
    draw = np.random.default_rng(5)
    shards = np.sort(draw.integers(0, 40, 3000))
    codes = draw.integers(0, 1 << 40, 3000, np.uint64)
    codes[::3] = codes[1::3] ^ np.uint64(0b1011)
    codes[:20] = codes[20:40]  # equal fingerprints
    near = (np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4) & (shards[:, None] == shards[None, :])
    links = simhash.bk_links(shards, codes, 4, block=500)
    assert near[links[0], links[1]].all()
    group = np.arange(len(codes))
    for a, b in links.T:
        group[group == group[a]] = group[b]
    assert all((group[row] == group[i]).all() for i, row in enumerate(near))

    roots, children = simhash.plant_trees(shards, codes, 4)
    node, edge = np.divmod(np.flatnonzero(children < len(codes)), 65 + 8)
    child = children[children < len(codes)]
    assert (np.bitwise_count(codes[node] ^ codes[child]) == edge - 4).all()
    assert sorted([*child, *set(roots)]) == list(range(len(codes)))  # every fingerprint is one node
    assert len(simhash.bk_links(shards[:0], codes[:0], 4).T) == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(300, 200), (200, 200), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(101), 0), 200: 200, 300: 200}


@pytest.mark.parametrize("length,anchor", [(50, 16), (7, 3)])
def test_removed_repeats_equal_brute_force(docs, rows, length, anchor):
    first = {}
    windows = lambda words: [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for w in windows(words) if i is not None else ():
            first[w] = min(first.get(w, i), i)
    expected = Counter()
    for i, words in split:
        gone = set()
        for at, w in enumerate(windows(words) if i is not None else ()):
            if first[w] < i:
                gone.update(range(at, at + length))
        expected[(i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode())] += 1
    got = substring_dedup.remove_repeats(docs, length, anchor).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == expected
    assert all(sum(b - a for a, b in r.repeats) == r.n_removed for r in got)


@pytest.mark.parametrize("group_docs", [2048, 3])
def test_packed_pieces_hold_every_token_once(docs, rows, group_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in rows)
    pieces = packing.pack_documents(docs, RANKS, group_docs=group_docs).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids) and zlib.crc32(p.ids) == p.ids_crc32
        by_sequence[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id, p.doc_tokens].append((p.start, p.ids))
    for parts in by_sequence.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and min(parts)[0] == 0
        assert sum(n for _, n in parts) <= 1024
    if group_docs > len(rows):
        assert sum(1024 - sum(n for _, n in x) for x in by_sequence.values()) < 1024
    for (i, tokens), count in Counter((i, len(t)) for i, t in expected.elements()).items():
        ids = b"".join(b for _, b in sorted(by_doc[i, tokens]))
        assert len(ids) == 4 * tokens * count
        if count == 1:
            assert expected[i, tuple(np.frombuffer(ids, "<u4").tolist())] == 1


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(3).integers(1, 100, 500)
    free, expected = [100] * 500, np.zeros(500, int)
    for i in np.argsort(-sizes, kind="stable"):
        expected[i] = next(b for b in range(500) if free[b] >= sizes[i])
        free[expected[i]] -= sizes[i]
    assert (packing.first_fit_decreasing(sizes, 100) == expected).all()


def test_mix_meets_its_weights(spark):
    sizes = {"web": 3000, "news": 700, "books": 500, None: 400}
    table = spark.createDataFrame([(n, prose(n, 5 + n % 9), None, s, None) for n, s in enumerate(s for s, k in sizes.items() for _ in range(k))], SCHEMA)
    plan = {r.mix_source: r for r in mixing.mixing_plan(table, 0.99, 3.0).collect()}
    assert sum(r.weight for r in plan.values()) == pytest.approx(1)
    assert plan["web"].repeats == pytest.approx(1) and max(r.repeats for r in plan.values()) <= 3.001
    mixed = mixing.mix_sources(table, 0.99, 3.0)
    read = {r.source: r for r in mixed.groupBy("source").agg(F.sum(mixing.token_count(F.col("text"))).alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    total = sum(r.n for r in read.values())
    for source, r in plan.items():
        assert read[source].docs == sizes[source]
        assert read[source].n / total == pytest.approx(r.weight, abs=0.002)
    early = {r.source: r["count"] for r in mixed.filter("mix_position < 0.25").groupBy("source").count().collect()}
    assert early["web"] / sum(early.values()) == pytest.approx(plan["web"].weight, abs=0.03)


def test_mix_is_the_same_however_its_blocks_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 4)
    rows = [(i, "w " * (i % 7 + 1), "a" if i % 4 else None) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plans = []
    for span in (1, 5, 4096):
        monkeypatch.setattr(mixing, "SPAN_BLOCKS", span)
        plans.append(sorted(map(str, mixing.mixing_plan(table).collect())))
    assert plans[0] == plans[1] == plans[2]
    small = next(r for r in mixing.mixing_plan(table).collect() if r.mix_source is None)
    read = [r.tokens for r in mixing.mix_sources(table).filter("source is null").select(mixing.token_count(F.col("text")).alias("tokens")).collect()]
    assert small.last_block is not None and 0 <= sum(read) - small.repeats * small.tokens < 7  # at most a document over its budget


def test_training_order_follows_the_mix(spark, docs):
    table = docs.unionByName(docs.filter("doc_id = 17")).withColumn("stream_index", F.lit("x"))
    mixed = mixing.mix_sources(table)
    found = mixing.training_order(mixed.repartition(5)).collect()
    assert sorted(r.stream_index for r in found) == list(range(mixed.count()))
    places = [r.mix_position for r in sorted(found, key=lambda r: r.stream_index)]
    assert places == sorted(places)
    assert Counter((r.doc_id, r.text, r.mix_epoch) for r in found) == Counter((r.doc_id, r.text, r.mix_epoch) for r in mixed.collect())
    assert mixing.training_order(mixed.limit(0)).isEmpty()


def test_temperature_reaches_the_entropy_or_the_repetition_limit(spark):
    tokens = np.array([1e6, 2e5, 1e5, 3e4])
    table = spark.createDataFrame([(float(t),) for t in tokens], "tokens double")

    def entropy(x):
        p = tokens**x / (tokens**x).sum()
        return -(p * np.log(p)).sum() / np.log(4)

    assert entropy(mixing.temperature(table, 0.9, 1e9)) == pytest.approx(0.9, abs=1e-4)
    assert (1e6 / 3e4) ** (1 - mixing.temperature(table, 0.9, 2.0)) == pytest.approx(2, abs=1e-3)


def test_language_is_known_on_held_out_documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    net = language.train(language.training_pieces(table.filter(~language.held_out())))
    found = language.identify_languages(table.filter(language.held_out()), net).join(table.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right / total > 0.95


def test_texts_without_letters_have_no_language(docs):
    net = language.train(language.training_pieces(docs))
    got = {r.doc_id: r for r in language.identify_languages(docs, net).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} >= {12, 13, 14, 16}
    assert got[10].lang_pred in ("en", "fr") and 0 < got[10].score <= 1
    assert language.keep_known_languages(docs).filter("doc_id in (12, 13, 14, 16)").isEmpty()


def test_texts_of_languages_that_look_alike_stay(spark):
    # Made-up texts of one kind under four labels, which nothing can tell apart.
    table = spark.createDataFrame([(i, prose(i, 120), f"variant-{i % 4}", None, None) for i in range(400)], SCHEMA)
    assert language.keep_known_languages(table).count() == 400


def test_distinct_languages_have_a_bound_above_chance(spark):
    pieces = [(prose(i, 20).translate({c: c + shift for c in range(97, 123)}).encode(), str(shift)) for i in range(40) for shift in (0, 975, 1330)]
    _, _, own = language.own_scores(language.train(pieces), [lang for _, lang in pieces], [text for text, _ in pieces])
    bounds = language.least_scores(3, spark.createDataFrame([(lang, p) for (_, lang), p in zip(pieces, own)], "lang string, own double"))
    assert set(bounds) == {"0", "975", "1330"} and all(0.38 < b < 0.41 for b in bounds.values())


def test_network_gradients_equal_differences():
    net = language.new_network(["a", "b", "c"], hidden=3)
    for name in ("bytes_in", "state_in", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    text, labels = np.random.default_rng(1).integers(0, 256, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, grads = language.gradients(net, text, labels)
    for w, g in zip(net.weights(), grads):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 3e-3
        up = language.gradients(net, text, labels)[0]
        w[at] -= 6e-3
        assert (up - language.gradients(net, text, labels)[0]) / 6e-3 == pytest.approx(g[at], rel=0.01)
        w[at] += 3e-3


def test_licenses_are_found_where_they_stand(spark):
    mit, apache = license_scan.TEMPLATES[0][1], "Licensed under the Apache License, Version 2.0."
    texts = [f"{prose(1, 400)} {mit} {prose(2, 30)}\n{apache} {apache}", mit.replace("free of charge, ", "").upper(), "The license plate under the car was new.", None, ""]
    table = with_clashing_names(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA))
    got = [(r.doc_id, r.license, round(r.coverage, 1), r.first_word) for r in license_scan.scan_licenses(table).orderBy("doc_id", "first_word").collect()]
    words = len(mit.split())
    assert got == [(0, "MIT", 1.0, 400), (0, "Apache-2.0", 1.0, 430 + words), (0, "Apache-2.0", 1.0, 437 + words), (1, "MIT", 1.0, 0)]


@pytest.mark.parametrize("line", ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0."])
def test_every_copy_of_a_repeated_license_line_is_found(line):
    scanner, size = license_scan.Scanner(license_scan.TEMPLATES, license_scan.MIN_COVERAGE), len(line.split())
    for before in range(size + 1):
        text = " ".join([prose(1, 20 + before), *[line] * 5, prose(2, 9)])
        assert [m[2] for m in scanner.scan(text)] == [20 + before + size * n for n in range(5)]


@pytest.mark.parametrize("line,expected", [
    ("Licensed under the Elastic License.", "Elastic"),
    ("Licensed under the Apache License.", "Apache"),
    ("Licensed under the Apache License 2.0.", "Apache-2.0"),
    ("Distributed under the MIT Licence.", "MIT"),
    ("Released under the BSD 3-Clause License.", "BSD-3-Clause"),
    ("Licensed under the Unheard License.", None),
    ("All rights reserved.", "All-Rights-Reserved"),
    ("Some rights reserved.", None),
    ("Alle Rechte vorbehalten.", "All-Rights-Reserved"),
    ("Unauthorized copying of this file, via any medium is strictly prohibited.", "Proprietary"),
    ("Proprietary and confidential.", "Proprietary"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License.", "GPL"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
     "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
     "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0"),
])
def test_a_license_is_reported_by_its_own_name_and_version(line, expected):
    scanner = license_scan.Scanner(license_scan.TEMPLATES, license_scan.MIN_COVERAGE)
    assert [m[0] for m in scanner.scan(f"{prose(1, 30)} {line} {prose(2, 30)}")] == [expected] * (expected is not None)


def test_patience_pairs_rise_and_match():
    a, b = prose(1, 60).split(), prose(1, 60).split()
    b[10:20], b[40] = b[15:20] + b[10:15], "x"
    pairs = license_scan.patience(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and len(pairs) >= 54
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, simhash.near_duplicates, simhash.drop_near_duplicates,
    substring_dedup.remove_repeats, mixing.mix_sources, language.keep_known_languages, license_scan.scan_licenses,
    lambda docs: packing.pack_documents(docs, RANKS), lambda docs: language.identify_languages(docs, None),
])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize("line, expected", [
    ("SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed", "MPL-2.0"),
    ("CC0 1.0 Universal", "CC0-1.0"), ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("MIT License\n\nCopyright (c) someone", "MIT"), ("Released under the GPL", "GPL"), ("It is licensed under GPLv3.", "GPL-3.0"),
    ("available under the Creative Commons Attribution-ShareAlike 4.0 License", "CC-BY-SA-4.0"),
    ("Not licensed under the MIT License", None), ("It is not released under the GPL", None), ("Everybody talks about the MIT License today", None),
])
def test_common_license_lines(line, expected):
    found = license_scan.Scanner(license_scan.TEMPLATES, license_scan.MIN_COVERAGE).scan(f"some text before\n{line}\nand behind")
    assert [m[0] for m in found] == ([expected] if expected else [])


def test_one_id_with_two_texts(spark):
    other = prose(21, 90)
    rows = [(1, prose(20, 90), "en"), (2, prose(20, 90), "en"), (2, other, "en")]
    docs = spark.createDataFrame([(i, t, lang, "web", None) for i, t, lang in rows], SCHEMA)
    assert {(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()} == {(1, prose(20, 90)), (2, other)}


def test_least_scores_count_every_text_of_a_language(spark):
    # 300 texts that the network is sure of, then 700 that it isn't.
    own = spark.createDataFrame([("en", 0.9 if i < 300 else 0.6) for i in range(1000)], "lang string, own double")
    assert language.least_scores(2, own) == {"en": pytest.approx(0.51)}


def test_every_labelled_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_DOCS", 40)
    rows = [(i, prose(i, 30), f"l{i % 50}" if i < 300 else "rare", "web", None) for i in range(301)]
    pieces = language.training_pieces(spark.createDataFrame(rows, SCHEMA))
    assert {lang for _, lang in pieces} == {f"l{i}" for i in range(50)} | {"rare"}


def test_texts_with_letters_stay_whatever_their_ids(spark, monkeypatch):
    # One language always has probability 1, so only texts without letters go.
    monkeypatch.setattr(language, "train", lambda pieces: language.new_network(["en"]))
    monkeypatch.setattr(language, "least_scores", lambda *_: {"en": 0.5})
    rows = spark.createDataFrame([(2, "known", "en", "web", None), (2, "", "en", "web", None), (3, None, "en", None, None), (None, "also", "en", None, 7)], SCHEMA)
    assert sorted((r.text, r.n_chars) for r in language.keep_known_languages(rows).collect()) == [("also", 7), ("known", None)]
