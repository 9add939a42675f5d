"""The filter audit against running every order of the filters over made-up documents."""

from __future__ import annotations

import math
from itertools import permutations

from tests.llm.rows import documents, prose, with_clashing_names
from transferwatch.llm.filter_audit import audit_filters, judge_documents, path_counts

FAULTS = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
    "D": lambda text, words: any(c in text for c in "#$%&*|"),
}


def _words(text):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def test_every_order_of_the_filters(spark):
    more = [(30, prose(9, 250) + " #1", None), (31, "A " * 250, "web"), (32, prose(9, 250).upper(), "web"), (33, " |é", "web"), (34, "A " * 250, "books")]
    docs = documents(spark).unionByName(spark.createDataFrame([(i, t, None, s, None) for i, t, s in more], documents(spark).schema))
    labels = spark.createDataFrame([(3, 1, 0), (4, 1, 1), (9, 1, 0), (9, 0, 0), (31, None, 1), (34, 0, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {3, 4, 9}, {4, 31, 34}
    rows = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    fails = [{f for f, fault in FAULTS.items() if fault(t, _words(t))} | ({"E"} if i is not None and any(j is not None and j < i and u == t for j, u, _ in rows) else set()) for i, t, _ in rows]
    expected, removed_in_all = {}, {}
    for part in {s for _, _, s in rows}:
        mine = [(i, f) for (i, _, s), f in zip(rows, fails) if s == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                failing = sum(name in f for _, f in mine)
                counts = len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in mine), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)
                expected[part, "".join(order), step] = counts
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
    got = audit_filters(judge_documents(with_clashing_names(docs), labels), "ABCDE").collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[r.part, r.filter_order, r.step], r
        assert r.shapley == removed_in_all[r.part, r.filter_order[r.step - 1]]
    assert audit_filters(judge_documents(docs.limit(0), labels), "ABCDE").isEmpty()


def test_orders_through_each_subset():
    reach, leave = path_counts(4)
    for subset in range(16):
        size = subset.bit_count()
        assert (reach[subset], leave[subset]) == (math.factorial(size), math.factorial(4 - size))
