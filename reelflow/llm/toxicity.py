"""Toxicity of documents, learned from document labels alone, and the sentences that cause it.

A document counts as toxic if any sentence is. Sentence scores are therefore combined by
noisy-or, and the sentence weights are fitted so that the combined scores match the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
SCORED = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])
SCORED_DDL = "score double, sentences array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights of a sentence, its bias, and the chance that a text without any such word is toxic."""

    weights: dict[str, float]
    bias: float
    leak: float

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """(chance that the text is toxic, its sentences that likely are). Empty texts get the leak."""
        clean, found = 1 - self.leak, []
        if text and not self.weights.keys().isdisjoint(WORD.findall(text.lower())):
            for m in SENTENCE.finditer(text):
                known = self.weights.keys() & set(WORD.findall(m[0].lower()))
                if known:
                    chance = 1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in sorted(known))))
                    clean *= 1 - chance
                    if chance >= 0.5:
                        found.append({"start": m.start(), "end": m.end(), "score": float(chance)})
        return float(1 - clean), found


def _train(bags: list[tuple[int, list[list[int]]]], n_words: int, steps: int = 400) -> tuple[np.ndarray, float, float]:
    """(word weights, bias, leak) that maximise the likelihood of the labels, by full-batch Adam."""
    label = np.array([y for y, _ in bags], float)
    doc = np.array([d for d, (_, sentences) in enumerate(bags) for _ in sentences], np.int64)
    sentences = [s for _, own in bags for s in own]
    row = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    word = np.array([w for s in sentences for w in s], np.int64)
    theta = np.zeros(n_words + 2)
    theta[-2:] = -1.0, -3.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        z = theta[-2] + np.bincount(row, theta[word], len(sentences))
        p = 1 / (1 + np.exp(-z))
        leak = 1 / (1 + np.exp(-theta[-1]))
        log_clean = np.log1p(-leak) + np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags))
        clean = np.clip(np.exp(log_clean), 1e-9, 1 - 1e-9)
        pull = label * clean / (1 - clean) - (1 - label)  # slope of the likelihood by -log_clean
        slope = np.zeros_like(theta)
        by_sentence = pull[doc] * p
        slope[:-2] = np.bincount(word, by_sentence[row], n_words) - 0.05 * theta[:-2]
        slope[-2:] = by_sentence.sum() - 0.05 * theta[-2], pull.sum() * leak
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta += 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return theta[:-2], float(theta[-2]), float(1 / (1 + np.exp(-theta[-1])))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, evidence: float = 12, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their id, and all words that occur in three of
    their toxic documents or more, at least double the odds that a document is toxic, and do so too often to be chance
    (``evidence`` is the least chi-squared statistic). Only these words' places in the sample reach the driver. Labels
    other than 0 and 1 are ignored. Without a toxic document, every score is the same small leak.
    """
    chosen = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_toxic")).where(
        "_toxic IN (0, 1) AND _id IS NOT NULL").orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    # The limit above bounds the side that is broadcast.
    sample = docs.select(F.col(id_column).alias("_id"), F.lower(text_column).alias("_text")).join(
        F.broadcast(chosen), "_id").where("_text IS NOT NULL")
    words = F.array_distinct(F.split("_text", r"[^\p{L}]+"))
    counts = sample.select("_toxic", F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(
        F.sum("_toxic").alias("bad"), F.count("*").alias("n")).where("bad >= 3")
    total = sample.agg(F.coalesce(F.sum("_toxic"), F.lit(0)).alias("bad"), F.count("*").alias("n")).first()
    base = (total["bad"] + 0.5) / (total["n"] + 1)
    n, bad = F.col("n"), F.col("bad")
    stands_out = bad * (1 - base) > 2 * (n - bad) * base
    # How much likelier the word's share of toxic documents is than the usual share, as a chi-squared statistic.
    surprise = 2 * (bad * F.log(bad / n / base) + F.when(n > bad, (n - bad) * F.log((1 - bad / n) / (1 - base))).otherwise(0))
    best = counts.where(stands_out & (surprise > evidence)).orderBy("word").collect()
    index = {r["word"]: i for i, r in enumerate(best)}

    @F.arrow_udf("array<array<int>>")
    def known(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([[s for m in SENTENCE.finditer(text.as_py())
                             if (s := sorted({index[w] for w in WORD.findall(m[0]) if w in index}))]
                            for text in column], pa.list_(pa.list_(pa.int32())))

    bags = [(r["_toxic"], r["s"]) for r in sample.select("_id", "_toxic", known("_text").alias("s")).orderBy("_id").collect()]
    if not index:
        return ToxicityModel({}, 0.0, float(min(base, 0.49)))
    weights, bias, leak = _train(bags, len(index))
    return ToxicityModel(dict(zip(index, weights.tolist())), bias, leak)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``sentences``: character spans of those that are likely toxic."""

    @F.arrow_udf(SCORED_DDL)
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = [model.score(text.as_py()) for text in column]
            yield pa.array([{"score": s, "sentences": found} for s, found in rows], SCORED)

    return score(text)
