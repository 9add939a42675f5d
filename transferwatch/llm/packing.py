"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt into random groups, and each group is packed on its own: whole
sequences are cut from long documents first, and what is left of each document goes,
longest first, into the first sequence with room for it.  A tournament tree of the
sequences' free places finds that one.  The emptiest sequences are then cut up to fill
the gaps of the others, so all gaps of a group together are shorter than one sequence.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.llm.common import read_table, spread

SEQUENCE_TOKENS = 1024
GROUP_DOCS = 2048
#: A group of very long documents is packed in parts of about so many tokens.
GROUP_TOKENS = 1 << 23
#: Id that ends each document.
END = 0
#: How the tokenizer divides a text before it joins bytes, and its special token.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}


def load_tokenizer(ranks: bytes):
    """A byte-level BPE tokenizer from the content of its rank file: base64 bytes and an id on each line."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens=SPECIAL
    )


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: items in order of falling size, each into the first bin with room.

    The bins' free places are the leaves of a tournament tree whose inner nodes hold the larger of
    their two children, so a bin is found in a logarithmic number of steps.
    """
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    free, bins = [capacity] * (2 * leaves), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            node += free[node] < size
        bins[item] = node - leaves
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def pack_group(tokens: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with so many ``tokens`` each."""
    pieces, filled = [], []
    for doc, n in enumerate((tokens // capacity).tolist()):
        for i in range(n):
            pieces.append((doc, i * capacity, capacity, len(filled), 0))
            filled.append(capacity)
    rest = np.flatnonzero(tokens % capacity)
    if not len(rest):
        return pieces
    sizes = tokens[rest] % capacity
    content: list[list[tuple[int, int, int]]] = [[] for _ in range(len(rest))]
    for doc, size, b in zip(rest.tolist(), sizes.tolist(), first_fit_decreasing(sizes, capacity).tolist()):
        content[b].append((doc, int(tokens[doc]) - size, size))
    content = sorted(filter(None, content), key=lambda c: -sum(p[2] for p in c))
    needed = -(-int(sizes.sum()) // capacity)
    loose = [p for c in content[needed:] for p in c]
    for c in content[:needed]:
        room = capacity - sum(p[2] for p in c)
        while room and loose:
            doc, start, size = loose.pop()
            cut = min(room, size)
            c.append((doc, start, cut))
            if size > cut:
                loose.append((doc, start + cut, size - cut))
            room -= cut
        at = 0
        for doc, start, size in c:
            pieces.append((doc, start, size, len(filled), at))
            at += size
        filled.append(at)
    return pieces


_PIECES = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def _packer(ranks: bytes, capacity: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, group, used = load_tokenizer(ranks), None, 0
        names, docs, size = [], [], 0

        def finish() -> Iterator[pa.RecordBatch]:
            nonlocal names, docs, size, used
            found = pack_group(np.fromiter(map(len, docs), np.int64, len(docs)), capacity)
            for at in range(0, len(found), 4096):
                rows = []
                for doc, start, length, sequence, offset in found[at : at + 4096]:
                    ids = docs[doc][start : start + length].astype("<u4").tobytes()
                    rows.append((names[doc], start, length, zlib.crc32(ids), len(docs[doc]), (group << 32) + used + sequence, offset, ids if with_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
            used += 1 + max((p[3] for p in found), default=-1)
            names, docs, size = [], [], 0

        for batch in batches:
            groups, ids, texts = (batch[c].to_pylist() for c in ("group", "doc_id", "text"))
            for g, doc_id, text in zip(groups, ids, texts):
                if docs and (g != group or size > GROUP_TOKENS):
                    yield from finish()
                if g != group:
                    group, used = g, 0
                names.append(doc_id)
                docs.append(np.append(tokenizer.encode_to_numpy(text or "", allowed_special="all"), np.uint32(END)))
                size += len(docs[-1])
        if docs:
            yield from finish()

    return pack


def pack_documents(
    docs: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS, group_docs: int = GROUP_DOCS, with_ids: bool = True
) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) that fill sequences of ``sequence_tokens`` tokens.

    Each row of ``docs`` is tokenised with the vocabulary in ``ranks_file`` and ended by id 0; null text counts as empty.  Each of its ids
    lies in exactly one piece: ``start`` counts the document's ids before it, ``offset`` those before
    it in the sequence.  ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers (null
    without ``with_ids``).  Rows that repeat an id are packed as documents of their own.  An empty
    table gives no rows.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    groups = max(1, -(-docs.count() // group_docs))
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), spread(groups).alias("group"))
    dealt = dealt.repartition("group").sortWithinPartitions("group", "doc_id")
    kinds = ", ".join(f"{f.name} {'binary' if f.name == 'ids' else 'long'}" for f in _PIECES)
    return dealt.mapInArrow(_packer(ranks, sequence_tokens, with_ids), kinds)


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of 1024 tokens, without the ids themselves."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), f"{tokenizer_dir}/byte_bpe_50k.tiktoken", with_ids=False).drop("ids")
