"""Ready-made jobs over whole tables agree with the tokenizer libraries and with plain computations."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelflow.llm import jobs
from reelflow.sources.storage import read_table

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    return {r.doc_id: r.text or "" for r in read_table(spark, sf_small, "documents").collect()}


def packed_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_counts(spark, sf_small, texts):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    for r in jobs.document_token_counts(spark, sf_small).collect():
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)


def test_token_files(spark, sf_small, texts):
    tokenizer, start = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), 0
    got = sorted(jobs.document_token_files(spark, sf_small).collect())
    assert len(got) == len(texts)
    for r in got:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc32(packed_ids(ids)))
        start += len(ids)


def test_packing_places_every_token_once(spark, sf_small, texts):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, sf_small).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, own in pieces.items():
        ids, at = [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 2], 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == crc32(packed_ids(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for held in windows.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 4096


def test_pieces(spark, sf_small, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    for r in jobs.document_pieces(spark, sf_small).collect():
        ids = model.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed_ids(ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_nearest_embeddings(spark, sf_small):
    rows = {r[0]: np.floor(256 * np.array(r[1], float)).astype(int) for r in read_table(spark, sf_small, "embeddings").select("vec_id", "embedding").collect()}
    want = {(q, rank, v, s) for q in rows if q % 50 == 0 for rank, (s, v) in enumerate(sorted(
        ((int(rows[q] @ x), v) for v, x in rows.items() if v != q), key=lambda t: (-t[0], t[1]))[:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in jobs.nearest_embeddings(spark, sf_small).collect()} == want


def test_page_verdicts(spark, sf_small):
    urls = {r.page_id: r.url for r in read_table(spark, sf_small, "pages").select("page_id", "url").collect()}
    got = jobs.page_verdicts(spark, sf_small).collect()
    assert len(got) == len(urls)
    for r in got:
        assert not r.host or f"://{r.host}" in urls[r.page_id].lower()
        fit = [(len(h) + len(p), v) for h, p, v in jobs.URL_RULES if (r.host == h or r.host.endswith(f".{h}")) and r.path.startswith(p)]
        assert r.verdict == (max(fit)[1] if fit else r.verdict) and (r.rule is not None) == bool(fit)


def test_held_out_quality_and_toxicity(spark, sf_medium):
    labels = read_table(spark, sf_medium, "labels")
    for job, label in ((jobs.document_neighbour_quality, "quality"), (jobs.document_toxicity, "toxic")):
        got = job(spark, sf_medium).join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull()).select(
            (F.col("predicted") == F.col(label)).cast("int").alias("right")).agg(F.avg("right")).first()[0]
        assert got >= 0.95
