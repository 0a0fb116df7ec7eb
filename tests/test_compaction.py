"""Merging small files changes no row, and both writers go on afterwards. Session rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.contracts import RAW_WATCH_SCHEMA
from reelflow.plans import stages
from reelflow.sources import compaction, storage
from reelflow.sources.paged import PagedIngest
from reelflow.streaming import landing, sessions

RUN = dt.date(2024, 7, 1)


def frame(spark, numbers, minutes="5"):
    day = lambda i: (None, "", "2024-01-01", "2024-01-02")[i % 4]
    return spark.createDataFrame([(f"s{i}", "u", "m", day(i), "TV", minutes, "50", "play", "HD", "USA", "no", "") for i in numbers], RAW_WATCH_SCHEMA)


def bag(df):
    return Counter(map(tuple, df.collect()))


def files(scan):
    return {r.watch_date: r.files for r in compaction.files_per_day(scan.withColumn("file", F.col("_metadata.file_path"))).collect()}


def test_pages_are_merged_and_paging_goes_on(spark):
    ingest = PagedIngest(spark, f"{storage.work_dir(spark, 'test_compact')}/bronze", page_size=7)
    source = frame(spark, [*range(30), 3, 3])
    ingest.drain(source)
    assert ingest.compact() and files(ingest.stored()) == {"d": 1, "d2024-01-01": 1, "d2024-01-02": 1, None: 1}
    assert bag(ingest.committed()) == bag(source) and ingest.cursor() == 32
    assert not ingest.compact()
    grown = source.unionByName(frame(spark, range(100, 120)))
    assert [r.rows for r in ingest.drain(grown)] == [7, 7, 6]
    assert bag(ingest.committed()) == bag(grown) and ingest.cursor() == 52
    assert ingest.compact() and bag(ingest.committed()) == bag(grown)


def test_a_stop_before_the_commit_changes_nothing(spark, monkeypatch):
    ingest = PagedIngest(spark, f"{storage.work_dir(spark, 'test_compact')}/bronze", page_size=7)
    source = frame(spark, range(20))
    ingest.drain(source)
    before = files(ingest.stored())
    with monkeypatch.context() as m:
        m.setattr(ingest, "_commit", lambda *_, **__: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            ingest.compact()
    assert files(ingest.stored()) == before and bag(ingest.committed()) == bag(source)
    assert ingest.compact() and bag(ingest.committed()) == bag(source)


def test_epochs_are_merged_and_the_stream_goes_on(spark):
    path = f"{storage.work_dir(spark, 'test_compact')}/silver"
    for epoch, numbers in enumerate((range(12), range(8, 20), range(4))):
        sessions.write_epoch(stages.merge_landings([frame(spark, numbers, minutes=str(9 - epoch))]), path, epoch, RUN)
    before = bag(sessions.read_silver(spark, path))
    assert sessions.compact(spark, path) and set(files(sessions.stored(spark, path)).values()) == {1}
    assert bag(sessions.read_silver(spark, path)) == before
    assert not sessions.compact(spark, path)
    sessions.write_epoch(stages.merge_landings([frame(spark, range(4), minutes="7")]), path, 2, RUN)  # repeated after a restart
    assert bag(sessions.read_silver(spark, path)) == before
    sessions.write_epoch(stages.merge_landings([frame(spark, [0, 99], minutes="1")]), path, 3, RUN)
    after = {r.session_id: r.watch_duration_minutes for r in sessions.read_silver(spark, path).collect()}
    assert len(after) == 21 and after["s0"] == after["s99"] == 1
    assert sessions.compact(spark, path) and len(bag(sessions.read_silver(spark, path))) == 21


def test_a_single_epoch_is_read_as_it_is(spark):
    path = f"{storage.work_dir(spark, 'test_compact')}/silver"
    ranked = lambda: "Window" in sessions.read_silver(spark, path)._jdf.queryExecution().toString()
    for epoch in range(2):
        sessions.write_epoch(stages.merge_landings([frame(spark, range(8), minutes=str(9 - epoch))]), path, epoch, RUN)
    assert ranked()
    assert sessions.compact(spark, path) and not ranked()
    assert {r.session_id: r.watch_duration_minutes for r in sessions.read_silver(spark, path).collect()} == {f"s{i}": 8 for i in range(8)}


def test_a_micro_batch_writes_few_files_a_day(spark):
    work = storage.work_dir(spark, "test_stream_files")
    frame(spark, range(400)).write.parquet(f"{work}/source")
    stream = landing.read_stream_dir(spark, f"{work}/source", RAW_WATCH_SCHEMA)
    sessions.start_silver_stream(spark, stream, f"{work}/silver", f"{work}/checkpoint", RUN, rocksdb_state=False).awaitTermination()
    assert set(files(sessions.stored(spark, f"{work}/silver")).values()) == {1}
    assert sessions.read_silver(spark, f"{work}/silver").count() == 400


def test_versions_in_different_micro_batches_need_no_state(spark):
    """Silver keeps the smallest version whether it came first or last, and the checkpoint doesn't grow with the sessions."""
    work = storage.work_dir(spark, "test_stream_versions")
    for numbers, minutes in ((range(8), "5"), (range(4, 12), "7"), (range(2), "3")):
        frame(spark, numbers, minutes=minutes).coalesce(1).write.mode("append").parquet(f"{work}/source")
    stream = landing.read_stream_dir(spark, f"{work}/source", RAW_WATCH_SCHEMA, 1)
    sessions.start_silver_stream(spark, stream, f"{work}/silver", f"{work}/checkpoint", RUN, rocksdb_state=False).awaitTermination()
    assert len(sessions.epochs(spark, f"{work}/silver")) == 3
    kept = {r.session_id: r.watch_duration_minutes for r in sessions.read_silver(spark, f"{work}/silver").collect()}
    assert kept == {f"s{i}": 3 if i < 2 else 5 if i < 8 else 7 for i in range(12)}
    assert not storage.path_exists(spark, f"{work}/checkpoint/state")


def test_large_days_keep_several_files(spark):
    rows = frame(spark, range(4000))
    scan = rows.withColumn("file", F.concat(F.lit("f"), F.expr("substr(session_id, -1)")))
    need = compaction.fewer_files(scan, rows_per_file=400)
    assert need == {None: 3, "": 3, "2024-01-01": 3, "2024-01-02": 3}
    path = f"{storage.work_dir(spark, 'test_compact')}/t"
    storage.encode_day(compaction.deal(rows, need)).write.partitionBy("watch_date").parquet(path)
    assert all(1 <= n <= 3 for n in files(spark.read.parquet(path)).values())
    assert compaction.fewer_files(scan, rows_per_file=100) == {}
