"""Removal of passages that an earlier document already has, by seed and extend.

1. Seeds: each window of ``length`` words is represented by the smallest hash of its word
   groups (winnowing).  Neighbouring windows mostly share that anchor, so a document gives one
   row per anchor: the stretch of words that its windows cover.
2. Join on anchors: a stretch that a smaller document has word for word is repeated as a
   whole.  Copies are aggregated before the join; pairs of documents are never listed.
3. Extend: where documents share an anchor but not the whole stretch, the match is extended
   to both sides of the anchor window by window, for one document of each different stretch.
4. Neighbouring repeated windows grow together into maximal repeats, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.llm.common import read_table, split_join, stored

MIN_WORDS = 50
#: Words in an anchor.
ANCHOR_WORDS = 16
_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)  # an array: products wrap around


def word_hashes(text: bytes) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    words = text.split()  # bytes: at ASCII white space only
    return np.fromiter(map(digest, words), np.uint64, len(words))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive words, put together from hashes of 1, 2, 4 ... words."""
    total, done, part, size, power = None, 0, words, 1, _BASE
    while True:
        if length & size:
            piece = part[done : done + len(words) - length + 1]
            total = piece.copy() if total is None else total * power + piece
            done += size
        if size * 2 > length:
            return _mixed(total)
        part, size, power = part[:-size] * power + part[size:], size * 2, power * power


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


def stretches(words: np.ndarray, length: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: the anchor, a hash of the words covered, first window, number of windows."""
    if len(words) < length:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    anchors = _window_minimum(sequence_hashes(words, anchor_words), length - anchor_words + 1)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    counts = np.diff(np.append(starts, len(anchors)))
    # A run's words are known by the hashes of its windows, each mixed with its place in the run.
    place = np.arange(len(anchors)) - np.repeat(starts, counts)
    covered = np.add.reduceat(_mixed(sequence_hashes(words, length) + place.astype(np.uint64) * _BASE), starts)
    return anchors[starts], _mixed(covered + counts.astype(np.uint64)), starts, counts


def _keyed(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``doc_id`` together tell rows apart even where ids repeat."""
    slim = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return slim.withColumn("row_key", F.xxhash64("doc_id", "text"))


def _find_stretches(length: int, anchor_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(word_hashes(t.encode("utf-8", "replace")), length, anchor_words) for t in batch["text"].to_pylist()]
            of = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            anchor, stretch, start, windows = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"].take(pa.array(of)), batch["doc_id"].take(pa.array(of)), pa.array(anchor.view(np.int64)),
                 pa.array(stretch.view(np.int64)), pa.array(start, pa.int32()), pa.array(windows, pa.int32())],
                ["row_key", "doc_id", "anchor", "stretch", "start", "windows"],
            )

    return find


def _list_windows(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc_id, text, parts in zip(*(batch[c].to_pylist() for c in ("row_key", "doc_id", "text", "parts"))):
                windows = sequence_hashes(word_hashes(text.encode("utf-8", "replace")), length)
                sizes = [p["windows"] for p in parts]
                at, first = np.unique(np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in parts]), return_index=True)
                anchors = np.repeat(np.array([p["anchor"] for p in parts], np.int64), sizes)[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), key)), pa.array(np.full(len(at), doc_id)), pa.array(anchors), pa.array(windows[at].view(np.int64)), pa.array(at, pa.int32())],
                    ["row_key", "doc_id", "anchor", "window", "start"],
                )

    return find


def repeated_windows(docs: DataFrame, length: int, anchor_words: int) -> DataFrame:
    """``row_key``, ``doc_id``, ``start`` and ``windows``: runs of windows whose words also start in a smaller document."""
    runs = stored(docs.filter("doc_id is not null").mapInArrow(
        _find_stretches(length, anchor_words), "row_key long, doc_id long, anchor long, stretch long, start int, windows int"
    ), "stretches")
    # The anchor is a hash of its own, so with it a stretch or a window is known by 128 bits in all.
    firsts = runs.groupBy("stretch", "anchor").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    firsts = stored(firsts, "first_stretches")
    shared = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")
    firsts = split_join(firsts, shared, "anchor", "left").filter("copies > 1 or variants > 1").select(
        "stretch", F.col("anchor").alias("first_anchor"), "first_id", "variants")
    known = stored(split_join(runs, firsts, "stretch").filter("anchor = first_anchor and (first_id < doc_id or variants > 1)").select(
        "row_key", "doc_id", "anchor", "start", "windows", (F.col("first_id") < F.col("doc_id")).alias("whole")), "shared_stretches")

    parts = known.filter("not whole").groupBy("row_key", "doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("parts"))
    listed = stored(docs.join(parts, ["row_key", "doc_id"]).select("row_key", "doc_id", "text", "parts").mapInArrow(
        _list_windows(length), "row_key long, doc_id long, anchor long, window long, start int"), "windows")
    least = listed.groupBy("window", F.col("anchor").alias("first_anchor")).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    extended = split_join(listed, least, "window").filter("anchor = first_anchor and first_id < doc_id").select(
        "row_key", "doc_id", "start", F.lit(1).alias("windows"))
    return known.filter("whole").select("row_key", "doc_id", "start", "windows").union(extended)


def _cut_repeats(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                words = text.encode("utf-8", "replace").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for run in runs or ():
                    edges[run["start"]] += 1
                    edges[run["start"] + run["windows"] + length - 1] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                bounds = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2).tolist()
                if bounds:
                    words = [w for w, x in zip(words, gone.tolist()) if not x]
                rows.append((len(gone), int(gone.sum()), b" ".join(words).decode(), bounds))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_words", "n_removed", "kept_text", "repeats"])

    return cut


def remove_repeats(docs: DataFrame, length: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Each document of ``docs`` (``doc_id``, ``text``) without the passages that a smaller ``doc_id`` has.

    A word goes if it lies in ``length`` consecutive words that also occur in a document with a smaller
    id; that document's own removals don't matter.  Words are runs of anything but ASCII white space.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words joined by one space) and
    ``repeats``, the maximal repeats as pairs of word positions, the second exclusive.  Null text has no words; rows without an id
    and repeats within one document (or between rows of one id) stay.  An empty table gives no rows.
    """
    keyed = _keyed(docs)
    runs = repeated_windows(keyed, length, anchor_words).groupBy("row_key", "doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return keyed.join(runs, ["row_key", "doc_id"], "left").select("doc_id", "text", "runs").mapInArrow(
        _cut_repeats(length), "doc_id long, n_words long, n_removed long, kept_text string, repeats array<array<long>>")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every text of ``documents``, as counts and a digest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")
