"""Quality of documents, voted on by the labelled documents most like them.

Texts are compared by latent semantic vectors: shares of their byte trigrams, which also tell of capitals, marks
and layout, and of repeated words, projected to the few directions in which the labelled texts differ most. Every document is compared
with every labelled one, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS = 2048
# Bytes of a text that are counted at a time, and documents or labelled texts that are compared at a time.
SLICE = 1 << 20
BLOCK = 1024


def term_weights(text: str | None) -> np.ndarray:
    """Root of each term's share of the whole text; zeros for null and very short ones.

    The last term is a word that repeats the one before, as a share of all words.
    """
    raw = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(TERMS + 1)
    for at in range(0, len(raw) - 2, SLICE):
        part = raw[at:at + SLICE + 2].astype(np.uint32)
        terms = ((part[:-2] * 65_599 + part[1:-1]) * 65_599 + part[2:]) * np.uint32(2_654_435_761) >> 21
        counts[:TERMS] += np.bincount(terms, minlength=TERMS)
    counts /= max(counts.sum(), 1)
    words = (text or "").split()
    counts[TERMS] = sum(map(eq, words, words[1:])) / max(len(words), 1)
    return np.sqrt(counts).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; zeros stay."""
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled texts as latent vectors of length one, and how to make such vectors."""

    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, weights: np.ndarray) -> np.ndarray:
        return unit((unit(weights) - self.centre) @ self.directions)

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest labelled texts, weighted by similarity."""
        rows = self.latent(weights)
        near, label = np.zeros((len(rows), 0), np.float32), np.zeros((len(rows), 0), np.float32)
        for at in range(0, len(self.vectors), BLOCK):
            cosine = rows @ self.vectors[at:at + BLOCK].T
            near = np.hstack([near, cosine])
            label = np.hstack([label, np.broadcast_to(self.labels[at:at + BLOCK], cosine.shape)])
            if near.shape[1] > self.neighbours:
                best = np.argpartition(-near, self.neighbours - 1, axis=1)[:, :self.neighbours]
                near, label = np.take_along_axis(near, best, 1), np.take_along_axis(label, best, 1)
        trust = np.maximum(near, 1e-6)
        return (trust * label).sum(axis=1) / trust.sum(axis=1)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000, directions: int = 64, neighbours: int = 15,
        id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> NeighbourModel:
    """Learn from labelled documents.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their id; of these, only the term weights reach
    the driver. Labels other than 0 and 1 are ignored. Without any labelled document every score is one half.
    """
    chosen = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")).where(
        "_label IN (0, 1) AND _id IS NOT NULL").orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)

    @F.arrow_udf("binary")
    def weighed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([term_weights(t.as_py()).astype(np.float16).tobytes() for t in column], pa.binary())

    # The limit above bounds the side that is broadcast.
    sample = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id").where(
        "_text IS NOT NULL").select("_id", "_label", weighed("_text").alias("weights")).orderBy("_id", "weights").collect()
    if not sample:
        return NeighbourModel(np.zeros(TERMS + 1, np.float32), np.zeros((TERMS + 1, 1), np.float32), np.zeros((1, 1), np.float32),
                              np.full(1, 0.5, np.float32), 1)
    rows = unit(np.frombuffer(b"".join(r["weights"] for r in sample), np.float16).reshape(-1, TERMS + 1).astype(np.float32))
    centre = rows.mean(axis=0)
    spread, axes = np.linalg.eigh(np.cov(rows, rowvar=False, bias=True))
    axes = axes[:, ::-1][:, :directions].astype(np.float32)
    return NeighbourModel(centre, axes, unit((rows - centre) @ axes), np.array([r["_label"] for r in sample], np.float32),
                          min(neighbours, len(rows)))


def quality(text: Column, model: NeighbourModel) -> Column:
    """Chance that a text has label 1, from 0 to 1; null and empty texts are judged like any text without trigrams."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [model.score(np.stack([term_weights(t.as_py()) for t in column[at:at + BLOCK]])) for at in range(0, len(column), BLOCK)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)
