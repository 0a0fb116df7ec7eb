"""Continuously maintained silver sessions and marts from the session stream.

Deduplication without a lateness bound: every version of a session may
arrive at any time, and the survivor is the smallest cleaned row whatever
the arrival order. Each micro-batch keeps its smallest version per
``session_id`` and writes it into silver under
``epoch=<batch id>/watch_date=<day>``, replacing only that epoch's directory,
so a replayed batch lands in the same place once. Silver is read by keeping
the smallest version per session over all epochs (merge on read). The smallest
of the batches' smallest versions is the smallest of all, so no state of
earlier sessions is needed beside silver, and nothing is dropped for lateness.
Many small epochs can be merged into one at any time (:func:`compact`).
A static batch landing can seed silver as epoch -1.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from reelflow.contracts import WATCH_HISTORY
from reelflow.operators.cleaning import apply_contract, keep_smallest_per_key, mark_repeated, split_by_marks, stamp
from reelflow.sources import compaction, storage

KEY = WATCH_HISTORY.key
EPOCH = "epoch"
SEED_EPOCH = -1
COMPACTION_SCHEMA = StructType([StructField("number", LongType()), StructField("replaced", ArrayType(LongType()))])
SILVER_SCHEMA = WATCH_HISTORY.schema(with_audit=True)
# Keeps state on local disk with incremental checkpoints, so that it is not bounded by executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def smallest_versions(rows: DataFrame) -> DataFrame:
    """The smallest cleaned version of each session in the rows of a micro-batch."""
    return keep_smallest_per_key(apply_contract(rows, WATCH_HISTORY), KEY)


def write_epoch(df: DataFrame, silver_path: str, epoch: int, run_date: dt.date) -> None:
    storage.write_by_day(stamp(df, run_date), f"{silver_path}/{EPOCH}={epoch}", "overwrite")


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution for the writes of a micro-batch, whose session has it turned off.

    Without it Spark ignores the rebalancing by day, and every task writes a file for every day.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def epochs(spark: SparkSession, silver_path: str) -> list[int]:
    """Epochs in which a silver table was written; none for one that only batch runs have written."""
    return [int(d.split("=")[1]) for d in storage.list_dirs(spark, silver_path) if d.startswith(f"{EPOCH}=")]


def seed_silver(batch_landing: DataFrame, silver_path: str, run_date: dt.date) -> None:
    """Write a static landing's cleaned sessions as the seed epoch of silver."""
    typed = apply_contract(batch_landing, WATCH_HISTORY)
    write_epoch(keep_smallest_per_key(typed, KEY), silver_path, SEED_EPOCH, run_date)


def replaced_epochs(spark: SparkSession, silver_path: str) -> list[int]:
    """Epochs whose rows a compaction has merged into another one."""
    log = storage.read_optional(spark, f"{silver_path}/_compactions", COMPACTION_SCHEMA)
    last = None if log is None else log.orderBy(F.desc("number")).first()
    return [] if last is None else last["replaced"]


def stored(spark: SparkSession, silver_path: str) -> DataFrame | None:
    """The scan of all epochs that count, with their number: those that no compaction has replaced."""
    schema = StructType([StructField(EPOCH, LongType(), True), *SILVER_SCHEMA.fields])
    df = storage.read_optional(spark, silver_path, schema)
    replaced = [] if df is None else replaced_epochs(spark, silver_path)
    return df.where(~F.col(EPOCH).isin(replaced)) if replaced else df


def read_versions(spark: SparkSession, silver_path: str) -> DataFrame:
    """Every stored version of every session, over all epochs that count."""
    df = stored(spark, silver_path)
    return spark.createDataFrame([], SILVER_SCHEMA) if df is None else df.select(*SILVER_SCHEMA.fieldNames())


def compact(spark: SparkSession, silver_path: str, rows_per_file: int = compaction.ROWS_PER_FILE) -> bool:
    """Merge the epochs of a streamed silver table into one with few files; False if no day would have fewer files.

    The merged rows are written as an epoch of their own first; then one entry in a log says which epochs it replaces.
    Epochs still being written don't take part. The stream goes on as before: an epoch that it repeats holds the
    rows that were merged, and later ones come on top.
    """
    df, known = stored(spark, silver_path), epochs(spark, silver_path)
    files = {} if df is None else compaction.fewer_files(df.withColumn("file", F.col("_metadata.file_path")), rows_per_file)
    if not files:
        return False
    done = [e for e in known if storage.path_exists(spark, f"{silver_path}/{EPOCH}={e}/_SUCCESS")]
    merged = keep_smallest_per_key(df.where(F.col(EPOCH).isin(done)).select(*SILVER_SCHEMA.fieldNames()), KEY, order=WATCH_HISTORY.columns)
    number = min([SEED_EPOCH, *known]) - 1
    compaction.deal(merged, files).write.mode("overwrite").partitionBy("watch_date").parquet(f"{silver_path}/{EPOCH}={number}")
    entry = spark.createDataFrame([(-number, done)], COMPACTION_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{silver_path}/_compactions")
    return True


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver sessions: the smallest version per session over every written epoch.

    An epoch holds each session once, so a table of a single one, as compaction leaves it, is read as it is. Of several, only
    sessions that more than one epoch holds are compared; all others are read where they are, and only in the columns asked for.
    """
    versions = read_versions(spark, silver_path)
    if len(set(epochs(spark, silver_path)) - set(replaced_epochs(spark, silver_path))) == 1:
        return versions
    single, several = split_by_marks(versions, F.col(KEY), mark_repeated(versions.select(KEY)))
    return single.unionByName(keep_smallest_per_key(several, KEY, order=WATCH_HISTORY.columns))


def start_silver_stream(spark: SparkSession, stream: DataFrame, silver_path: str, checkpoint_path: str,
                        run_date: dt.date, after_batch: Callable[[int], None] | None = None,
                        available_now: bool = True, rocksdb_state: bool = True) -> StreamingQuery:
    """Start maintaining silver sessions from ``stream``; ``after_batch`` runs after each epoch.

    Silver itself needs no state. ``rocksdb_state`` selects the RocksDB state store for steps of ``stream`` that keep
    some (the provider is fixed by the checkpoint when the query first starts).
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def write(batch: DataFrame, epoch: int) -> None:
        with adaptive_execution(batch.sparkSession):
            write_epoch(smallest_versions(batch), silver_path, epoch, run_date)
        if after_batch is not None:
            after_batch(epoch)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def mart_refresher(spark: SparkSession, silver_path: str, mart: Callable[[DataFrame], DataFrame],
                   name: str, gold_path: str) -> Callable[[int], None]:
    """A per-epoch hook that republishes one mart over the current silver sessions."""

    def refresh(_epoch: int) -> None:
        storage.publish_table(spark, mart(read_silver(spark, silver_path)), name, gold_path)

    return refresh
