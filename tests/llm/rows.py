"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 8))) for _ in range(words))


def documents(spark):
    """Copies, near copies, shared passages, ties, nulls, empty and long texts, repeated rows."""
    base, shared, long = prose(1, 300), prose(2, 80), prose(3, 30_000)
    near = base.split()
    near[150] = "changed"
    texts = [
        (5, base), (3, base), (9, base.replace(" ", " \n")), (4, " ".join(near)), (7, f"{prose(4, 60)} {shared} {prose(5, 60)}"),
        (8, f"{prose(6, 55)} {shared} {prose(7, 55)} {shared}"), (10, long), (11, long + " end"), (12, None), (13, ""), (14, " \t\n"),
        (15, "one two"), (16, "!!! ... 123"), (None, base), (None, None), (17, shared), (17, shared), (18, "été <|endoftext|> 日本語  x"),
    ]
    rows = [(i, t, ("en", "fr", None)[n % 3], ("web", "web", "books", None)[n % 4], None) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_names(docs):
    """``docs`` with further columns named like those that operators add or use."""
    for name in ("hash", "keep_id", "kept", "code", "component_id", "_hash", "group", "row_key", "block", "place", "tokens", "mix_epoch", "mix_source", "row", "repeats", "body", "letters", "score"):
        docs = docs.selectExpr("*", f"'x' as {name}")
    return docs
