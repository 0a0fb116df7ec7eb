"""The whole corpus pipeline on small tables with odd columns, and on empty ones. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from reelflow.sources.storage import work_dir

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizers")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ledger int, `a.b` string, _row int, `key` int"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tus", "ve"]) for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."


def save(spark, rows, labels):
    path = work_dir(spark, "test-corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_clean_documents_come_through_once(spark):
    texts = {i: prose(i) for i in range(40)} | {i: f"{prose(i)} Grobnak grobnak. {prose(i + 500)}" for i in range(40, 80)}
    texts |= {100: texts[1], 101: texts[2] + " Fin.", 102: "x", 103: None, 104: ""}
    rows = [(i, text, "en", "s", 1, i, f"ab{i}", 7, 8) for i, text in texts.items()]
    path = save(spark, rows, [(i, 1, int(i >= 40)) for i in range(80)])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == [f for f in spark.createDataFrame([], SCHEMA).columns]
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept.keys() == set(range(40)) and all(r["a.b"] == f"ab{i}" and r.ledger == i and (r["_row"], r["key"]) == (7, 8) for i, r in kept.items())
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == set(range(40))


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, save(spark, [], [])).collect() == []
