"""Runnable jobs over a folder of Parquet tables, each a function of (spark, data_dir).

Tokenizer files are read from the folder that TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import jaccard_join, packing, piece_encoding, quality_ledger, quality_neighbours, token_counts, token_files
from reelflow.llm import toxicity as tox
from reelflow.llm import url_rules, vector_search
from reelflow.llm.word_encoding import tokenizer_path
from reelflow.sources.storage import read_table, work_dir

# Host, path and verdict of the address rules in use.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def held_out(doc_id: str = "doc_id"):
    """One document in five, by a checksum of its id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), 2048)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the largest inner product for every fiftieth embedding."""
    return vector_search.largest_products(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5, work_dir(spark, "nearest-embeddings"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled under ``URL_RULES``."""
    rules = spark.createDataFrame(list(URL_RULES), "rule_host string, rule_path string, rule_verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list what they hold for each document."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), 0)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Documents packed into windows of at most 4,096 tokens: each piece with its ids and their checksum."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 2).withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows; ids as checksums only."""
    return packed_pieces(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the base and the current policy."""
    return quality_ledger.measure(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines", "ledger.n_repeat_words",
        (~quality_ledger.passes("base")).alias("base_failed"), quality_ledger.passes("v1").alias("kept"),
        F.col("ledger.failed").alias("failed_rules"))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> tox.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    return tox.fit(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, and how many of its sentences likely are."""
    docs = read_table(spark, data_dir, "documents")
    found = tox.toxicity(F.col("text"), toxicity_model(spark, docs, data_dir))
    return docs.select("doc_id", found.alias("t")).select(
        "doc_id", held_out().alias("held_out"), "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        F.size("t.sentences").alias("n_toxic_sentences"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    pieces = piece_encoding.encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), F.crc32("ends").alias("spans_crc32"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return jaccard_join.near_groups(read_table(spark, data_dir, "documents"), work_dir(spark, "near-documents"))


def document_neighbour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality; one in three, by a checksum of its id, is held out."""
    docs = read_table(spark, data_dir, "documents")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_neighbours.fit(docs, read_table(spark, data_dir, "labels").where(~apart))
    return docs.select("doc_id", apart.alias("held_out"), quality_neighbours.quality(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
