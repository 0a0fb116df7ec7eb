"""From raw documents to packed training windows, stage by stage.

Each stage is a function of (spark, docs, data_dir) that returns a table. Between stages the
table is written to shared storage and read again, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import jaccard_join, jobs, quality_ledger
from reelflow.llm import toxicity as tox
from reelflow.sources.storage import read_table, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality_ledger.measure(rows).where(quality_ledger.passes("v1")).select("row.*")


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely civil than toxic."""
    model = jobs.toxicity_model(spark, docs, data_dir)
    return docs.select(F.struct("*").alias("row"), tox.toxicity(F.col("text"), model).alias("found")).where("found.score < 0.5").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Ids may repeat: a document is known by its id and text together, so unlike texts with the same id all stay.
    """
    path = work_dir(spark, "near-copies")
    rows = docs.select(F.struct("*").alias("row"), "text", F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    jaccard_join.near_groups(rows.select("key", "text"), path, words=5, percent=80, id_column="key").groupBy(
        F.col("doc_id").alias("key"), "component_id").count().write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    once = rows.join(groups.where("count > 1 OR key <> component_id").select("key"), "key", "left_anti")
    repeated = rows.join(groups.where("count > 1 AND key = component_id").select("key"), "key", "left_semi")
    return once.unionByName(repeated.dropDuplicates(["key"])).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What is left, packed into training windows."""
    return jobs.packed_pieces(docs)


STAGES = [("quality rules", keep_good), ("toxicity", keep_civil), ("near copies", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, path = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{n}")
        docs = spark.read.parquet(f"{path}/{n}")
    return docs
