"""Toxicity of documents by logistic regression, learned online with FTRL-proximal.

Features are hashed words, their stems, pairs of neighbouring words and pairs with one word between
them. Each weight has a learning rate of its own, and an L1 penalty leaves most weights at
zero, so that the model is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from farebox.llm.samples import labelled_sample
from farebox.llm.text import blocks, identified, mapped, mixed, word_hashes

BUCKETS = 1 << 20

#: Bytes of a word that stand for its stem, so that unseen endings are recognised.
STEM = 7


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, stem, word pair and skipping pair of a text column."""
    words, rows = word_hashes(column)
    stems, _ = word_hashes(column, STEM)
    found, where = [words, mixed(stems + np.uint64(1))], [rows, rows]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        found.append(mixed(words[:-gap][same] * np.uint64(3) + words[gap:][same] + np.uint64(gap)))
        where.append(rows[gap:][same])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(where)


class Ftrl:
    """Weights of a logistic regression over features that are present or not."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) > self.l1, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2), 0)

    def learn(self, at: np.ndarray, y: int) -> None:
        """One step on a document whose distinct features are ``at``."""
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[at] += error * error


def train(sample: DataFrame, epochs: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and their weights; the last feature is the constant. One task learns from the bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in blocks(batches, "text"):
            at, rows = features(batch.column("text"))
            for i, (doc, y) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("y").to_pylist(), strict=True)):
                seen.append((doc, np.append(np.unique(at[rows == i]), BUCKETS).astype(np.int32), y))
        seen.sort(key=lambda x: x[0])
        model, order = Ftrl(), np.random.default_rng(0)
        for _ in range(epochs):
            for i in order.permutation(len(seen)):
                model.learn(*seen[i][1:])
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([kept.tobytes()]), pa.array([weights[kept].tobytes()])], names=["at", "weights"])

    row = sample.select("doc_id", "text", "y").repartition(1).mapInArrow(run, "at binary, weights binary").first()
    if row is None:  # nothing to learn from
        return np.zeros(0, np.int64), np.zeros(0)
    return np.frombuffer(row.at, np.int64), np.frombuffer(row.weights, np.float64)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, per_class: int = 5000, label: str = "toxic", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, for every row of ``docs``.

    At most ``per_class`` documents of each label are learned from, out of the labels for
    which ``learn_from`` holds. Whole texts are scored. A null or empty text scores what the
    constant alone gives, and 0.5 if nothing could be learned; null labels are not learned
    from; repeated rows and null ids are scored like any other, and other columns are ignored.
    """
    own = docs.select(*identified(docs, id_column, text_column))
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(own, labels, label, learn_from, per_class)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS + 1)
        weights[model.value[0]] = model.value[1]
        for batch in blocks(batches, "text"):
            at, rows = features(batch.column("text"))
            counts = weights[at] != 0
            present = np.unique(rows[counts] * BUCKETS + at[counts])
            total = weights[-1] + np.bincount(present // BUCKETS, weights[present % BUCKETS], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], names=["doc_id", "score"])

    return mapped(own, ["doc_id", "text"], run, "doc_id long, score double")
