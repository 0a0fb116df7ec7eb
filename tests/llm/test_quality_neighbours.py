"""Neighbour votes equal those of sorting all similarities, and tell unseen good texts from bad ones."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from reelflow.llm import quality_neighbours as qn


def made_up_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Invented prose, of which every third is spoilt by capitals or by repeated words."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice(["ka", "lo", "mi", "ren", "tus"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
        text = " ".join(words) + "."
        if i % 3 == 0:
            text = text.upper() + "!!" if i % 2 else " ".join(w for w in words[:9] for _ in range(8))
        out.append((i, text, int(i % 3 > 0)))
    return out


def frames(spark, rows):
    all_rows = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    return all_rows.select("doc_id", "text"), all_rows.select("doc_id", "quality")


def test_held_out_texts(spark):
    model = qn.fit(*frames(spark, made_up_texts(300, 1)))
    docs, labels = frames(spark, made_up_texts(120, 2))
    got = docs.select("doc_id", qn.quality(F.col("text"), model).alias("score")).join(labels, "doc_id").collect()
    assert len(got) == 120 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == r.quality for r in got) >= 116


def test_votes_equal_sorting_all_similarities():
    rng = np.random.default_rng(4)
    vectors = qn.unit(rng.normal(size=(2 * qn.BLOCK + 300, 8)).astype(np.float32))
    labels = rng.integers(0, 2, len(vectors)).astype(np.float32)
    n = qn.TERMS + 1
    model = qn.NeighbourModel(np.zeros(n, np.float32), rng.normal(size=(n, 8)).astype(np.float32), vectors, labels, 7)
    rows = rng.random((20, n)).astype(np.float32)
    for score, row in zip(model.score(rows), model.latent(rows)):
        cosine = vectors @ row
        top = np.argsort(-cosine)[:7]
        assert abs(score - (cosine[top] * labels[top]).sum() / cosine[top].sum()) < 1e-4


def test_weights_cover_the_whole_text(monkeypatch):
    text = "some words words and more, é " * 40
    whole = qn.term_weights(text)
    monkeypatch.setattr(qn, "SLICE", 64)
    assert np.allclose(qn.term_weights(text), whole)
    assert not qn.term_weights(None).any() and not qn.term_weights("a").any()


def test_missing_texts_and_labels(spark):
    docs, labels = frames(spark, [(1, None, 1), (2, "", 0), (3, "a text", None), (4, "b text", 7), (None, "c text", 1)])
    for model in (qn.fit(docs, labels), qn.fit(docs.limit(0), labels)):
        assert all(0 <= r.s <= 1 for r in docs.select(qn.quality(F.col("text"), model).alias("s")).collect())
    assert docs.limit(0).select(qn.quality(F.col("text"), model)).collect() == []
