"""Quality of documents by the vote of their nearest labelled neighbours.

Documents become vectors of hashed words and of word forms (capitals, signs, digits,
repeats), weighted by rarity and projected onto the main latent directions of a labelled
sample. The sample's vectors are broadcast; every document is compared with all of them in
blocks, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from farebox.llm.samples import labelled_sample
from farebox.llm.text import LOWER, blocks, flat, identified, mapped, spans_hash, tokens

WORDS, FORMS = 3840, 256
TERMS = WORDS + FORMS

#: Texts counted at once, however short; each takes a dense row of all terms.
BLOCK_ROWS = 512

#: Letters 1, digits 2, other signs 3; white space separates.
KINDS = np.array([0 if b in b" \t\n\v\f\r" else 1 if b >= 128 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)


def term_counts(column: pa.Array) -> np.ndarray:
    """How often each hashed word and each word form stands in each text, on a log scale."""
    data, offsets = flat(column)
    starts, ends, rows = tokens(data, offsets, KINDS)
    if not len(starts):
        return np.zeros((len(column), TERMS), np.float32)
    words = spans_hash(LOWER[data], starts, ends)
    capital = lambda at: (data[at] >= 65) & (data[at] <= 90)
    again = np.r_[False, (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])]
    form = KINDS[data[starts]] | (capital(starts) << 2) | (capital(ends - 1) << 3) | (again << 4) | ((ends - starts > 1).astype(int) << 5)
    before = np.r_[0, np.where(rows[1:] == rows[:-1], form[:-1] & 3, 0)]
    terms = np.concatenate([words % np.uint64(WORDS), WORDS + (form | before << 6)]).astype(np.int64)
    counts = np.bincount(np.tile(rows, 2) * TERMS + terms, minlength=len(column) * TERMS).reshape(-1, TERMS)
    return np.log1p(counts).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def latent_directions(matrix: np.ndarray, size: int, rounds: int = 4) -> np.ndarray:
    """The main right singular vectors of ``matrix``, by subspace iteration from a fixed start."""
    found = np.random.default_rng(0).standard_normal((matrix.shape[1], min(size + 16, *matrix.shape))).astype(np.float32)
    for _ in range(rounds):
        found, _ = np.linalg.qr(matrix.T @ (matrix @ found))
    _, _, turn = np.linalg.svd(matrix @ found, full_matrices=False)
    return (found @ turn.T[:, :size]).astype(np.float32)


class Neighbours:
    """Labelled latent vectors and what it takes to compare new texts with them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, size: int, nearest: int):
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
        weighted = unit(counts * self.rarity)
        self.directions = latent_directions(weighted, size)
        self.vectors, self.labels, self.nearest = unit(weighted @ self.directions), labels.astype(np.float32), min(nearest, len(labels))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among each text's nearest neighbours, by similarity; 0 for a text without words."""
        near = unit(unit(counts * self.rarity) @ self.directions) @ self.vectors.T
        top = np.argpartition(-near, self.nearest - 1, axis=1)[:, : self.nearest]
        weight = np.maximum(np.take_along_axis(near, top, 1), 0) ** 8
        return np.clip((weight * self.labels[top]).sum(1) / np.maximum(weight.sum(1), 1e-9), 0, 1)


def learn(sample: DataFrame, size: int = 64, nearest: int = 15) -> Neighbours | None:
    """A model from a small table of ``text`` and ``y``; none without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", rows=BLOCK_ROWS):
            counts = term_counts(batch.column("text"))
            terms = [np.flatnonzero(row) for row in counts]
            packed = [(t.astype(np.int16).tobytes(), row[t].tobytes()) for t, row in zip(terms, counts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*packed, strict=True)), batch.column("y")], names=["doc_id", "terms", "counts", "y"])

    rows = sorted(sample.select("doc_id", "text", "y").mapInArrow(run, "doc_id long, terms binary, counts binary, y int").collect())
    if not rows:
        return None
    counts = np.zeros((len(rows), TERMS), np.float32)
    for own, row in zip(counts, rows, strict=True):
        own[np.frombuffer(row.terms, np.int16)] = np.frombuffer(row.counts, np.float32)
    return Neighbours(counts, np.array([row.y for row in rows]), size, nearest)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, per_class: int = 2000, label: str = "quality", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, for every row of ``docs``.

    At most ``per_class`` documents of each label are learned from, out of the labels for
    which ``learn_from`` holds. Whole texts are scored. Null texts and texts without a word
    score 0, as do all if there is nothing to learn from; null labels are not learned from;
    repeated rows and null ids are scored like any other, and other columns are ignored.
    """
    own = docs.select(*identified(docs, id_column, text_column))
    model = docs.sparkSession.sparkContext.broadcast(learn(labelled_sample(own, labels, label, learn_from, per_class)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", rows=BLOCK_ROWS):
            scores = model.value.score(term_counts(batch.column("text"))) if model.value else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(float))], names=["doc_id", "score"])

    return mapped(own, ["doc_id", "text"], run, "doc_id long, score double")
