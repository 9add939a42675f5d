"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in segments, forwards and backwards, and gives
each byte a probability for every language.  A document's probabilities are the mean over
all its bytes.  It is trained here, in numpy, by backpropagation through time on pieces of a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferwatch.llm.common import read_table, stored, unused_name

UNKNOWN = "und"
HIDDEN = 8
#: Bytes in a segment, in training and in use.
SEGMENT = 96
#: Bounds of the training sample: documents of each language, documents in all (at least one of each), pieces of a document.
DOCS_PER_LANGUAGE, MAX_DOCS, PIECES = 600, 120_000, 4
STEPS, BATCH, RATE = 250, 192, 0.02
#: A text is in no known language if its best probability is less than this share of the way from chance
#: (1 / number of languages) to what nine in ten of that language's own texts get.
MIN_SHARE = 0.1


@dataclass
class Network:
    """Weights of both directions (first axis); gates are stacked as reset, update, candidate.

    The reset and update rows hold half of their weights, because sigmoid(x) = (1 + tanh(x / 2)) / 2.
    """

    languages: list[str]
    bytes_in: np.ndarray  # 2, 3 * hidden, 256
    state_in: np.ndarray  # 2, 3 * hidden, hidden
    out: np.ndarray  # languages, 2 * hidden
    bias: np.ndarray  # languages

    def weights(self) -> list[np.ndarray]:
        return [self.bytes_in, self.state_in, self.out, self.bias]


def new_network(languages: list[str], hidden: int = HIDDEN, seed: int = 0) -> Network:
    draw = np.random.default_rng(seed)
    part = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
    return Network(
        languages, part(2, 3 * hidden, 256, scale=0.3), part(2, 3 * hidden, hidden, scale=hidden**-0.5),
        part(len(languages), 2 * hidden, scale=0.1), np.zeros(len(languages), np.float32),
    )


def _states(net: Network, way: int, text: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (time, hidden, batch) of one direction over ``text`` (time, batch); ``keep`` gets each step's gates."""
    hidden, bytes_in, state_in = net.state_in.shape[2], net.bytes_in[way], net.state_in[way]
    states = np.empty((len(text), hidden, text.shape[1]), np.float32)
    h = np.zeros(states.shape[1:], np.float32)
    for t in range(len(text)):
        x, u = bytes_in.take(text[t], axis=1), state_in @ h
        gates = np.tanh(x[: 2 * hidden] + u[: 2 * hidden])
        gates += 1
        gates *= 0.5
        r, z = gates[:hidden], gates[hidden:]
        n = np.tanh(x[2 * hidden :] + r * u[2 * hidden :])
        if keep is not None:
            keep.append((h, r, z, n, u[2 * hidden :]))
        h = np.add(n, z * (h - n), out=states[t])
    return states


def _probabilities(net: Network, states: np.ndarray) -> np.ndarray:
    """Probabilities (time, languages, batch) from both directions' states (time, 2 * hidden, batch)."""
    scores = np.matmul(net.out, states) + net.bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def label_bytes(net: Network, text: np.ndarray) -> np.ndarray:
    """Probabilities (time, languages, batch) of every byte of ``text`` (time, batch)."""
    return _probabilities(net, np.concatenate([_states(net, 0, text), _states(net, 1, text[::-1])[::-1]], axis=1))


def gradients(net: Network, text: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross entropy over all bytes, and its gradients in the order of ``net.weights()``."""
    hidden, size = net.state_in.shape[2], text.size
    kept: list[list] = [[], []]
    states = np.concatenate([_states(net, 0, text, kept[0]), _states(net, 1, text[::-1], kept[1])[::-1]], axis=1)
    error = _probabilities(net, states)
    batch = np.arange(text.shape[1])
    loss = -float(np.log(error[:, labels, batch] + 1e-12).mean())
    error[:, labels, batch] -= 1
    error /= size
    back = np.matmul(net.out.T, error)
    grads = [np.zeros_like(w) for w in net.weights()]
    grads[2][:] = np.matmul(error, states.transpose(0, 2, 1)).sum(axis=0)
    grads[3][:] = error.sum(axis=(0, 2))
    for way in (0, 1):
        from_above = back[:, :hidden] if way == 0 else back[::-1, hidden:]
        read, inputs = text if way == 0 else text[::-1], []
        later = np.zeros((hidden, text.shape[1]), np.float32)
        for t in range(len(text) - 1, -1, -1):
            h, r, z, n, u = kept[way][t]
            dh = from_above[t] + later
            dn = dh * (1 - z) * (1 - n * n)
            # Twice the derivative of a sigmoid, as its weights are stored as halves.
            dr, dz = dn * u * r * (1 - r) * 2, dh * (h - n) * z * (1 - z) * 2
            to_state = np.concatenate([dr, dz, dn * r])
            grads[1][way] += to_state @ h.T
            later = dh * z + net.state_in[way].T @ to_state
            inputs.append(np.concatenate([dr, dz, dn]))
        flat = np.stack(inputs[::-1]).transpose(1, 0, 2).reshape(3 * hidden, -1)
        for row in range(3 * hidden):
            grads[0][way, row] = np.bincount(read.ravel(), weights=flat[row], minlength=256)
    return loss, grads


def train(pieces: list[tuple[bytes, str]], steps: int = STEPS, batch: int = BATCH, hidden: int = HIDDEN, seed: int = 0) -> Network | None:
    """A network fitted to labelled pieces of text, every language as often as any other; None without pieces."""
    pieces = [(text, lang) for text, lang in pieces if text]
    if not pieces:
        return None
    languages = sorted({lang for _, lang in pieces})
    net, draw = new_network(languages, hidden, seed), np.random.default_rng(seed)
    texts = np.stack([np.resize(np.frombuffer(text, np.uint8), SEGMENT) for text, _ in pieces])
    of = [np.flatnonzero([lang == x for _, lang in pieces]) for x in languages]
    first, second = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        labels = draw.integers(len(languages), size=batch)
        rows = np.array([draw.choice(of[x]) for x in labels])
        _, grads = gradients(net, np.ascontiguousarray(texts[rows].T), labels)
        rate = RATE * (1 - (step - 1) / steps)
        for w, g, m, v in zip(net.weights(), grads, first, second):  # Adam
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def _cut(text: bytes) -> tuple[np.ndarray, list[float]]:
    """Whole text as segments (rows), and how many of its bytes each labels first.

    The last segment reaches back over bytes that another has labelled; a shorter text is repeated.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) <= SEGMENT:
        return np.resize(data, (1, SEGMENT)), [float(len(data))]
    whole, rest = divmod(len(data), SEGMENT)
    rows = data[: whole * SEGMENT].reshape(whole, SEGMENT)
    if not rest:
        return rows, [float(SEGMENT)] * whole
    return np.concatenate([rows, data[None, -SEGMENT:]]), [float(SEGMENT)] * whole + [float(rest)]


def predict(net: Network, texts: list[bytes], width: int = 2048) -> np.ndarray:
    """Probabilities (texts, languages) of whole, non-empty texts."""
    total, sizes = np.zeros((len(texts), len(net.languages))), np.zeros(len(texts))
    held, owners, weights, rows = [], [], [], 0

    def label() -> None:
        nonlocal held, owners, weights, rows
        segments, owner, weight = np.concatenate(held), np.concatenate(owners), np.concatenate(weights)
        for at in range(0, len(segments), width):
            part = slice(at, at + width)
            pooled = label_bytes(net, np.ascontiguousarray(segments[part].T)).mean(axis=0).T
            np.add.at(total, owner[part], pooled * weight[part, None])
        held, owners, weights, rows = [], [], [], 0

    for i, text in enumerate(texts):
        segments, weight = _cut(text)
        held.append(segments)
        owners.append(np.full(len(segments), i))
        weights.append(weight)
        sizes[i], rows = sum(weight), rows + len(segments)
        if rows >= 8 * width:
            label()
    if rows:
        label()
    return total / sizes[:, None]


def training_pieces(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> list[tuple[bytes, str]]:
    """Pieces of about ``docs_per_language`` documents of each language, from anywhere in their texts."""
    labelled = labelled.select("doc_id", "lang", "text").filter("lang is not null and text is not null and text != ''")
    counts = stored(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("known"), F.min("doc_id").alias("first")), "languages")
    of_each = min(docs_per_language, MAX_DOCS // max(1, counts.count()))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    piece = lambda i: F.substring("text", F.pmod(F.xxhash64("doc_id", i), F.greatest(F.length("text") - SEGMENT, F.lit(1))).cast("int") + 1, F.lit(SEGMENT))
    # The first document of a language always takes part, so a rare one is learned, too.
    chosen = (chance * F.col("known") < of_each) | F.col("doc_id").eqNullSafe(F.col("first"))
    rows = labelled.join(counts, "lang").filter(chosen).select(
        "lang", F.transform(F.sequence(F.lit(1), F.lit(PIECES)), piece).alias("pieces")
    ).collect()
    return [(p.encode("utf-8", "replace"), r["lang"]) for r in sorted(rows, key=lambda r: (r["pieces"], r["lang"])) for p in r["pieces"]]


def best_languages(net: Network | None, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of every text and its probability; `UNKNOWN` and 0 for empty texts and without a network."""
    filled = [i for i, text in enumerate(texts) if text]
    langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if net and filled:
        found = predict(net, [texts[i] for i in filled])
        scores[filled] = np.clip(found.max(axis=1), 0, 1)
        for i, best in zip(filled, found.argmax(axis=1)):
            langs[i] = net.languages[best]
    return langs, scores


def identify_languages(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's probability) for each row of ``docs``.

    Only ``text`` is read.  A null text and a text without any letter are ``und`` with score 0, as is
    every text when there was nothing to learn from.  Repeated rows count each; a table without rows gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") if t and spoken else b"" for t, spoken in zip(batch["text"].to_pylist(), batch["letters"].to_pylist())]
            langs, scores = best_languages(net, texts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("text").rlike(r"\p{L}").alias("letters"))
    return slim.mapInArrow(scan, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, by id, that the network never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def least_scores(languages: int, own: DataFrame, min_share: float = MIN_SHARE) -> dict[str, float]:
    """For each language, the score under which a text predicted as that language is in no known one.

    ``own`` has ``lang`` and ``own``, the probability of that language, for every text whose language is known.
    ``languages`` that the network can't tell apart share the probability, so their own texts come close to
    chance, and so does their bound.
    """
    chance = 1 / languages
    typical = own.groupBy("lang").agg(F.percentile_approx("own", 0.1, 10_000).alias("score")).collect()  # a row for each language
    return {r["lang"]: chance + min_share * max(0.0, r["score"] - chance) for r in typical}


def own_scores(net: Network, langs: list[str | None], texts: list[bytes]) -> tuple[list[str], list[float], list[float | None]]:
    """For each non-empty text: its likeliest language, that one's probability and the probability of its language in ``langs``."""
    if not texts:
        return [], [], []
    found, place = predict(net, texts), {lang: i for i, lang in enumerate(net.languages)}
    own = [float(row[place[lang]]) if lang in place else None for row, lang in zip(found, langs)]
    return [net.languages[i] for i in found.argmax(axis=1)], np.clip(found.max(axis=1), 0, 1).tolist(), own


def keep_known_languages(docs: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The rows of ``docs`` whose language is known: those with letters and a score of `least_scores` or more.

    The network learns from ``lang`` of the documents that are not `held_out`, and the least scores come from
    all of these.  Where no document has a ``lang``, nothing can be learned and every text with letters stays.
    """
    net = train(training_pieces(docs.filter(~held_out())))
    spoken = docs.filter(F.col("text").rlike(r"\p{L}"))
    if net is None:
        return spoken
    known, best, score, own = (unused_name(docs, name) for name in ("known", "best", "score", "own"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"].to_pylist()]
            langs, scores, own_ones = own_scores(net, batch[known].to_pylist(), texts)
            judged = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(own_ones, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *judged], [*batch.schema.names, best, score, own])

    labelled = spoken.withColumn(known, F.when(~held_out(), F.col("lang").cast("string")))
    schema = T.StructType([*labelled.schema, *(T.StructField(c, t) for c, t in ((best, T.StringType()), (score, T.DoubleType()), (own, T.DoubleType())))])
    # Written once, because every text is judged before the least scores are known.
    judged = stored(labelled.mapInArrow(judge, schema), "languages")
    least = least_scores(len(net.languages), judged.filter(F.col(own).isNotNull()).select(F.col(known).alias("lang"), F.col(own).alias("own")), min_share)
    bounds = F.create_map(*(F.lit(x) for pair in least.items() for x in pair)) if least else F.create_map().cast("map<string,double>")
    # A language whose texts have no letters has no bound.
    return judged.filter(F.col(score) >= F.coalesce(bounds[F.col(best)], F.lit(0.0))).select(*docs.columns)


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``, and whether the document was held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, train(training_pieces(docs.filter(~held_out()))))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
