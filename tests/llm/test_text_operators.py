"""Token counts, token files, packing, pieces, quality and toxicity on small rows, odd ones included."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from reelflow.llm import packing, piece_encoding, quality_ledger, token_counts, token_files, toxicity
from reelflow.llm.word_encoding import tokenizer_path

# Invented fragments that join into texts with unusual white space, letters and special strings.
PARTS = [" ", "  ", "\n", "\t", "a", "b", "the", "É", "\u0301", "\xa0", "\u2003", "\x1c", "!", "'s", "'", "1", "23", "<|endoftext|>",
         "Σ", "漢", "𝔘", "▁", "\r\n", "<s>", "İ", "ﬁ", "The cat sat. ", "Über café, naïve\n"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    odd = ["".join(rng.choices(PARTS, k=rng.randint(1, 15))) for _ in range(400)]
    return [None, "", " ", "word", "word", "long text of words. " * 9000, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, ids string").repartition(3)


def ids_of(binary) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()


def library_ids(name: str, texts) -> list[list[int]]:
    model = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [model.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_counts_equal_the_library(docs, texts):
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json"), 2048).collect()}
    for i, (text, ids) in enumerate(zip(texts, library_ids("word_bpe_49k.json", texts))):
        assert got[i * 3][1:] == (len((text or "").encode()), len(ids), len(ids) > 2048), repr(text)


def test_ids_survive_packing_into_words():
    rng = np.random.default_rng(3)
    for n in (0, 1, 255, 256, 257, 5000):
        for bits in (1, 9, 17, 32):
            ids = rng.integers(0, 2**bits, n).astype(np.uint32)
            assert (token_files.unpack_ids(*token_files.pack_ids(ids), n) == ids).all()


def test_token_files_return_every_document_in_order(spark, docs, texts, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/t", tokenizer_path("byte_bpe_50k.json"), 0)
    got = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(got, library_ids("byte_bpe_50k.json", texts), strict=True)):
        assert (row.doc_id, row.start, ids_of(row.ids)) == (i * 3, start, [*ids, 0])
        start += len(ids) + 1


def test_packing_keeps_every_token_and_pads_nothing(docs, texts):
    rows = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 2, longest=64, tiers=3).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, ids_of(r.ids)))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window))
    for i, ids in enumerate(library_ids("word_bpe_49k.json", texts)):
        assert [x for _, part in sorted(by_doc[i * 3]) for x in part] == [*ids, 2]
    for parts in by_sequence.values():
        at = 0
        for offset, length, window in sorted(parts):
            assert offset == at
            at += length
        assert at == window <= 64 and window & (window - 1) == 0


def test_the_packing_stage_keeps_the_tokens(spark, docs, texts):
    by_doc = {}
    for r in corpus_pipeline.pack(spark, docs, "").collect():
        assert r.ids_crc32 == zlib.crc32(r.ids)
        by_doc.setdefault(r.doc_id, []).append((r.start, ids_of(r.ids)))
    for i, ids in enumerate(library_ids("word_bpe_49k.json", texts)):
        assert [x for _, part in sorted(by_doc[i * 3]) for x in part] == [*ids, 2]


def test_pieces_equal_the_library_and_cover_the_text(docs, texts):
    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in piece_encoding.encode_pieces(docs, path).collect()}
    for i, text in enumerate(texts):
        want, row = model.encode(text or "", add_bos=True, add_eos=True), got[i * 3]
        assert ids_of(row["ids"]) == want and row.decoded == model.decode(want), repr(text)
        spans = list(zip(ids_of(row.starts), ids_of(row.ends)))
        assert len(spans) == len(want) - 2
        covered = set().union(*(range(a, b) for a, b in spans)) if spans else set()
        assert covered == set(range(len((text or "").encode()))), repr(text)


def test_ledger_equals_a_plain_count(docs, texts):
    got = {r.doc_id: r for r in quality_ledger.measure(docs).select("doc_id", "ids", "ledger.*").collect()}
    more = {i * 3: t or "" for i, t in enumerate(texts)}
    for doc_id, text in more.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.ids) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), "x"), repr(text)


def test_policies_and_ablation_read_the_bits(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, "short"), (3, "same words here " * 40), (4, good.replace(" ", " # ")), (5, None)]
    measured = quality_ledger.measure(spark.createDataFrame(rows, "doc_id int, text string"))
    kept = {p: {r.doc_id for r in measured.where(quality_ledger.passes(p)).collect()} for p in ("base", "v1")}
    assert kept == {"base": {1, 4}, "v1": {1}}
    table = {r.rule: (r.n_failed, r.n_only_this) for r in quality_ledger.ablation(measured, "v1").collect()}
    assert table["few_words"] == (2, 2) and table["symbols"] == (1, 1)
    assert quality_ledger.ablation(measured.limit(0), "v1").where("n_failed > 0").isEmpty()


def test_toxicity_is_learned_from_document_labels(spark):
    # Invented words stand for insults here.
    rng = random.Random(2)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    rows = []
    for i in range(400):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(rng.randint(1, 12))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += rng.choice((" zorgful", " blarny"))
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(1000, 1), (None, 1), (7777, None)], "doc_id int, toxic int")
    model = toxicity.fit(docs, labels)
    scored = {r.doc_id: r for r in docs.select("*", toxicity.toxicity(F.col("text"), model).alias("t")).collect()}
    for i, text, toxic in rows:
        assert (scored[i].t.score >= 0.5) == bool(toxic)
        if toxic:
            assert any(w in text[s.start:s.end] for s in scored[i].t.sentences for w in ("zorgful", "blarny"))
    assert 0 <= scored[1000].t.score == scored[1001].t.score < 0.5
    assert toxicity.fit(docs, labels.limit(0)).weights == {}


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    word, piece = tokenizer_path("word_bpe_49k.json"), tokenizer_path("piece_bpe_32k.model")
    token_files.write_token_files(none, f"{tmp_path}/e", word, 0)
    for table in (token_counts.count_tokens(none, word, 9), packing.pack(none, word, 2), piece_encoding.encode_pieces(none, piece),
                  quality_ledger.measure(none), token_files.read_token_files(spark, f"{tmp_path}/e")):
        assert table.collect() == []
