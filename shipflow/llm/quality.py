"""Score text quality by a logistic regression over hashed word n-grams.

Two kinds of n-grams are counted: of the words themselves, and of their
looks (letter case, digits, symbols, length, a repeat of the word before),
which carry over to words that no training text has. Each has a fixed place
in the weight table by its hash. The weights are fitted one text at a time
with follow-the-regularised-leader updates, which leave rare n-grams at zero.
A text's score is a sparse dot product: the mean weight of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipflow.llm.labelled import held_out, labelled_sample
from shipflow.llm.words import hash_spans, mix, text_bytes, text_slices, word_spans

TABLE_BITS = 18
MOST_PER_CLASS = 4000  # bounds the fit: this many training texts of either label at most
ROUNDS = 3
_ALPHA, _BETA, _L1, _L2 = 2.0, 1.0, 1e-4, 1e-3
_SCALE = 20.0


def _looks() -> np.ndarray:
    """Per byte: capital, small or non-ASCII letter, digit, punctuation, other symbol."""
    kinds = np.full(256, 16, dtype=np.uint8)
    kinds[[*b".,;:?'-\""]] = 8
    kinds[ord("0") : ord("9") + 1] = 4
    kinds[ord("a") : ord("z") + 1] = 2
    kinds[128:] = 2
    kinds[ord("A") : ord("Z") + 1] = 1
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    return kinds


_LOOKS = _looks()


def ngram_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word of every text the table places of the n-grams that end there, and each text's first word.

    One row for each word: its word and word pair, its look and the runs of
    two and three looks. A text's first words have shorter runs.
    """
    data, starts = text_bytes(texts)
    first, end, offsets = word_spans(data, starts)
    if not len(first):
        return np.zeros((0, 5), dtype=np.int32), offsets
    words = hash_spans(data, first, end)
    opens = np.zeros(len(words) + 1, dtype=bool)
    opens[offsets] = True
    opens = opens[:-1]

    def previous(x: np.ndarray) -> np.ndarray:
        out = np.concatenate([[x.dtype.type(0)], x[:-1]])
        out[opens] = 0
        return out

    before = previous(words)
    looks = np.bitwise_or.reduceat(_LOOKS[data], first).astype(np.uint64)
    looks |= (_LOOKS[data[first]] == 1).astype(np.uint64) << np.uint64(5)
    looks |= (before == words).astype(np.uint64) << np.uint64(6)
    looks |= np.minimum((end - first) // 4, 3).astype(np.uint64) << np.uint64(7)
    looks += np.uint64(1)
    two = looks + (previous(looks) << np.uint64(10))
    three = looks + (previous(two) << np.uint64(10))
    grams = [words, words * np.uint64(3) + mix(before), looks, two, three]
    return np.stack([(mix(g + np.uint64(k << 40)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for k, g in enumerate(grams)], 1), offsets


def fit_weights(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights by n-gram place, and the intercept last."""
    size = 1 << TABLE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    rows = []
    for part in text_slices(texts):
        places, offsets = ngram_places(part)
        for a, b in zip(offsets[:-1], offsets[1:]):
            at, counts = np.unique(places[a:b], return_counts=True)
            rows.append((np.append(at, np.int32(size)), np.append(_SCALE * counts / max(counts.sum(), 1), 1.0)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= _L1, 0.0, -(z - np.sign(z) * _L1) / ((_BETA + np.sqrt(n)) / _ALPHA + _L2))

    # Both labels weigh the same in total.
    share = np.bincount(labels, minlength=2) / max(len(labels), 1)
    for _ in range(ROUNDS):
        for (at, x), label in zip(rows, labels):
            w = weights(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x * 0.5 / share[label]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) * _ALPHA**-1 * w
            n[at] += gradient**2
    return weights(z, n)


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each text; a text without words has only the intercept."""
    places, offsets = ngram_places(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[places].sum(axis=1))])
    mean = (sums[offsets[1:]] - sums[offsets[:-1]]) * _SCALE / np.maximum(np.diff(offsets) * places.shape[1], 1)
    return 1 / (1 + np.exp(-np.clip(mean + weights[-1], -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, target: str = "quality", most_per_class: int = MOST_PER_CLASS) -> np.ndarray:
    """Weights fitted in one task on a bounded sample of the labelled documents."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [b for b in batches if b.num_rows]:
            rows = pa.Table.from_batches(found).sort_by("order")
            w = fit_weights(rows["text"].combine_chunks(), rows["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([w.astype(np.float32).tobytes()], pa.binary())], names=["weights"])

    sample = labelled_sample(docs, labels, target, most_per_class).repartition(1)
    found = sample.mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], dtype=np.float32) if found else np.zeros((1 << TABLE_BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, held_out and score (0 to 1, higher is better) of every whole text.

    Null and empty texts get the score of a text without n-grams. Repeated
    rows are scored alike, other columns are ignored, and an empty table
    gives no rows.
    """
    table = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_texts(part, table.value) for part in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.concatenate([np.zeros(0), *scores]))],
                names=["doc_id", "held_out", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose text scores `least` or more."""
    table = docs.sparkSession.sparkContext.broadcast(weights)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_texts(part, table.value) for part in text_slices(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) >= least))

    return docs.mapInArrow(good, docs.schema)
