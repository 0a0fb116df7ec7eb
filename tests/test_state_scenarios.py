"""Stateful behaviour: paged ingest runs, stops and inserts; session cleaning reruns and schema checks.

Session rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.contracts import MOVIES, RAW_WATCH_SCHEMA, USERS
from reelflow.operators.audits import landing_lag
from reelflow.operators.cleaning import ContractViolation
from reelflow.plans import stages
from reelflow.plans.layout import Layout
from reelflow.sources import storage
from reelflow.sources.jdbc import slice_predicates
from reelflow.sources.paged import PagedIngest
from reelflow.streaming import sessions

COLS = RAW_WATCH_SCHEMA.fieldNames()
RUN = dt.date(2024, 7, 1)


def make_rows(n, start=0, day=lambda i: f"2024-01-{1 + i % 28:02d}"):
    out = []
    for i in range(start, start + n):
        d = None if i % 9 == 4 else day(i)
        out.append((f"s{i:04d}", f"u{i % 5}", f"m{i % 3}", d, " smart TV", str(i), "50", "play", "HD", "USA",
                    "no", ""))
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_WATCH_SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.select(*COLS).collect())


@pytest.fixture
def bronze(spark):
    return f"{storage.work_dir(spark, 'test_paged')}/bronze"


def test_pages_of_ten_then_late_rows(spark, bronze):
    ingest = PagedIngest(spark, bronze, page_size=10)
    src = make_rows(25)
    sizes = [ingest.run(frame(spark, src)).rows for _ in range(4)]
    assert sizes == [10, 10, 5, 0]
    assert ingest.cursor() == 25
    more = src + make_rows(7, start=25, day=lambda i: "2024-02-15")
    assert ingest.run(frame(spark, more)).rows == 7
    assert ingest.cursor() == 32
    assert ingest.run(frame(spark, more)).rows == 0
    assert bag(ingest.committed()) == bag(frame(spark, more))


def test_first_page_is_the_page_order_prefix(spark, bronze):
    ingest = PagedIngest(spark, bronze, page_size=10)
    src = frame(spark, make_rows(30))
    ingest.run(src)
    got = sorted(r.session_id for r in ingest.committed().collect())
    want = [r.session_id for r in src.orderBy(F.expr("try_cast(watch_date AS DATE)").asc_nulls_last(),
                                              "session_id").limit(10).collect()]
    assert got == sorted(want)


class StoppedIngest(PagedIngest):
    def _commit(self, *_):
        raise InterruptedError


def test_stop_before_commit_replays_in_place(spark, bronze):
    src = frame(spark, make_rows(23))
    with pytest.raises(InterruptedError):
        StoppedIngest(spark, bronze, page_size=10).run(src)
    assert PagedIngest(spark, bronze, page_size=10).cursor() == 0
    PagedIngest(spark, bronze, page_size=10).run(src)
    with pytest.raises(InterruptedError):
        StoppedIngest(spark, bronze, page_size=10).run(src)
    again = PagedIngest(spark, bronze, page_size=10)
    assert again.cursor() == 10
    again.drain(src)
    assert again.cursor() == 23
    assert bag(again.committed()) == bag(src)


def test_back_dated_and_repeated_inserts_load_once(spark, bronze):
    ingest = PagedIngest(spark, bronze, page_size=10)
    first = make_rows(20)
    ingest.drain(frame(spark, first))
    inserted = make_rows(4, start=100, day=lambda i: "2024-01-02") + [first[3], first[3]]
    grown = frame(spark, first + inserted)
    ingest.drain(grown)
    assert ingest.cursor() == 26
    assert bag(ingest.committed()) == bag(grown)


def test_drained_pages_are_those_of_single_runs(spark, bronze):
    src = frame(spark, make_rows(47) + make_rows(3)).repartition(5)
    for path in ("runs", "drain"):
        PagedIngest(spark, f"{bronze}/{path}", page_size=7).run(frame(spark, make_rows(9)))
    one_by_one, at_once = (PagedIngest(spark, f"{bronze}/{path}", page_size=10) for path in ("runs", "drain"))
    sizes = [one_by_one.run(src).rows for _ in range(6)]
    assert [r.rows for r in at_once.drain(src, max_runs=2)] == sizes[:2]
    assert [r.rows for r in at_once.drain(src)] == sizes[2:5] and sizes[5] == 0 and at_once.drain(src) == []
    assert at_once.cursor() == one_by_one.cursor() == 50
    for batch in range(6):
        assert bag(at_once.stored().where(f"batch_id = {batch}")) == bag(one_by_one.stored().where(f"batch_id = {batch}"))


def test_a_drain_commits_many_pages_at_once(spark, bronze):
    src = frame(spark, make_rows(45))
    ingest = PagedIngest(spark, bronze, page_size=10)
    assert [r.rows for r in ingest.drain(src)] == [10, 10, 10, 10, 5]
    assert storage.count_files(spark, ingest.commit_path) == 1
    assert bag(ingest.committed()) == bag(src)


def test_pages_of_a_stopped_drain_are_replaced(spark, bronze, monkeypatch):
    ingest = PagedIngest(spark, bronze, page_size=10)
    first = make_rows(45)
    ingest.drain(frame(spark, first), max_runs=1)
    with monkeypatch.context() as m:
        m.setattr(ingest, "_log", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            ingest.drain(frame(spark, first), max_runs=3)
    assert ingest.cursor() == 10 and ingest.committed().count() == 10
    grown = frame(spark, first + make_rows(30, start=100, day=lambda i: "2023-12-31"))
    assert [r.batch_id for r in ingest.drain(grown)] == [1, 2, 3, 4, 5, 6, 7]
    assert bag(ingest.committed()) == bag(grown) and ingest.cursor() == 75


def test_a_drain_compares_only_days_loaded_in_part(spark, bronze, monkeypatch):
    src = frame(spark, make_rows(45))
    ingest, compared = PagedIngest(spark, bronze, page_size=3), []
    ingest.drain(src, max_runs=1)
    begun = {r.watch_date for r in ingest.committed().collect()}
    full_difference = type(src).exceptAll

    def difference(rows, loaded):
        compared.extend(r.watch_date for r in rows.collect())
        return full_difference(rows, loaded)

    monkeypatch.setattr(type(src), "exceptAll", difference)
    ingest.drain(src)
    assert set(compared) <= begun and bag(ingest.committed()) == bag(src)


def _landings(spark, rows):
    return {"batch": frame(spark, rows), "stream": None}


def test_rerun_adds_nothing_and_append_all_repeats(spark):
    rows = make_rows(12) + [make_rows(1)[0]]
    path = f"{storage.work_dir(spark, 'test_silver')}/silver"
    for _ in range(2):
        stages.clean_watch_history(spark, _landings(spark, rows), path, RUN)
    assert stages.read_silver_watch(spark, path).count() == 12
    path_all = f"{storage.work_dir(spark, 'test_silver_all')}/silver"
    for _ in range(3):
        stages.clean_watch_history(spark, _landings(spark, rows), path_all, RUN, stages.APPEND_ALL)
    assert stages.read_silver_watch(spark, path_all).count() == 36


def test_null_session_id_is_not_appended_twice(spark):
    rows = make_rows(3) + [("", "u9", "m1", "2024-01-03", "", "", "", "", "", "", "", "")]
    path = f"{storage.work_dir(spark, 'test_silver_null')}/silver"
    for _ in range(2):
        stages.clean_watch_history(spark, _landings(spark, rows), path, RUN)
    silver = stages.read_silver_watch(spark, path)
    assert silver.count() == 4
    assert silver.where(F.col("session_id").isNull()).count() == 1


def test_missing_contract_column_fails_and_absent_landings_skip(spark):
    path = f"{storage.work_dir(spark, 'test_silver_missing')}/silver"
    lacking = frame(spark, make_rows(2)).drop("quality")
    with pytest.raises(ContractViolation, match="quality"):
        stages.clean_watch_history(spark, {"batch": lacking, "stream": None}, path, RUN)
    assert stages.clean_watch_history(spark, {"batch": None, "stream": None}, path, RUN) is False
    assert not storage.path_exists(spark, path)


def test_null_dates_keep_their_own_partition(spark):
    path = f"{storage.work_dir(spark, 'test_days')}/t"
    rows = frame(spark, make_rows(10))
    storage.write_by_day(rows, path, "overwrite")
    days = storage.list_dirs(spark, path)
    assert "watch_date=__HIVE_DEFAULT_PARTITION__" in days
    back = storage.read_by_day(spark, path, RAW_WATCH_SCHEMA)
    assert back.columns == COLS
    assert bag(back) == bag(rows)


def test_blank_and_missing_days_are_paged_once(spark, bronze):
    src = frame(spark, make_rows(30, day=lambda i: "" if i % 3 == 0 else f"2024-01-{1 + i:02d}"))
    ingest = PagedIngest(spark, bronze, page_size=7)
    ingest.drain(src)
    assert bag(ingest.committed()) == bag(src)


@pytest.fixture
def layout(spark):
    layout = Layout(storage.work_dir(spark, "test_refresh"))
    users = spark.createDataFrame([("u1",)], "user_id string")
    movies = spark.createDataFrame([("m1", "One")], "movie_id string, title string")
    fill = lambda df, contract: df.select("*", *[F.lit(None).cast("string").alias(c) for c in contract.columns if c not in df.columns])
    stages.full_load(spark, fill(users, USERS), fill(movies, MOVIES), layout)
    return layout


@pytest.mark.parametrize("by_day", [False, True])
def test_refresh_reads_a_landing_of_another_writer(spark, layout, by_day):
    rows = frame(spark, make_rows(40))
    writer = rows.withColumn("extra", F.lit(1)).write
    (writer.partitionBy("watch_date") if by_day else writer).parquet(layout.batch_landing)
    marts = stages.refresh(spark, layout, stages.STREAM, run_date=RUN)
    assert marts["user_engagement"].agg(F.sum("sessions"), F.sum("total_watch_minutes")).first() == (40, sum(range(40)))


def test_batch_run_adds_to_silver_of_a_stream(spark, layout):
    silver = layout.silver("watch_history")
    for epoch in (0, 1):  # the stream delivers the same sessions twice
        sessions.write_epoch(stages.merge_landings([frame(spark, make_rows(10))]), silver, epoch, RUN)
    frame(spark, make_rows(25)).write.parquet(layout.batch_landing)
    for _ in range(2):
        marts = stages.refresh(spark, layout, stages.STREAM, run_date=RUN)
        assert marts["user_engagement"].agg(F.sum("sessions"), F.sum("total_watch_minutes")).first() == (25, sum(range(25)))


def test_publishing_leaves_other_tables_alone(spark, layout):
    spark.sql("DROP TABLE IF EXISTS peak_hours")
    spark.range(3).write.saveAsTable("peak_hours")
    for n in (1, 2):
        assert storage.publish_table(spark, spark.range(n), "peak_hours", layout.gold(f"p{n}")).count() == n
    assert spark.table("peak_hours").count() == 3
    spark.sql("DROP TABLE peak_hours")
    spark.sql(f"DROP TABLE {storage.GOLD_DATABASE}.peak_hours")


def test_landing_lag_percentiles(spark):
    rows = [(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 1, 23, 59) + dt.timedelta(milliseconds=250 * i)) for i in range(1, 101)]
    got = landing_lag(spark.createDataFrame(rows, "event_time timestamp, received_at timestamp")).collect()
    assert [tuple(r)[1:] for r in got] == [(100, 12.5, 23.75, 24.75, 25.0)]


def test_slices_number_every_key_once():
    assert slice_predicates("k", ["b", "B"]) == [f"CASE WHEN \"k\" < 'B' THEN 0 WHEN \"k\" < 'b' THEN 1 ELSE 2 END = {n}" for n in range(3)]


def test_only_sessions_of_several_epochs_are_compared(spark, layout, monkeypatch):
    silver, compared = layout.silver("watch_history"), []
    later = [(r[0], "a", *r[2:]) for r in make_rows(3, start=18)]
    nameless = [(None, user, *make_rows(1)[0][2:]) for user in ("u8", "u7")]
    for epoch, rows in enumerate((make_rows(20) + nameless[:1], make_rows(10, start=20) + later[:2] + nameless[1:])):
        sessions.write_epoch(stages.merge_landings([frame(spark, rows)]), silver, epoch, RUN)
    smallest = sessions.keep_smallest_per_key

    def keep(df, *args, **kwargs):
        compared.extend(r.session_id for r in df.collect())
        return smallest(df, *args, **kwargs)

    monkeypatch.setattr(sessions, "keep_smallest_per_key", keep)
    users = {r.session_id: r.user_id for r in sessions.read_silver(spark, silver).collect()}
    assert sessions.read_silver(spark, silver).count() == len(users) == 31
    assert (users["s0018"], users["s0019"], users["s0017"], users[None]) == ("a", "a", "u2", "u7")
    assert set(compared) == {"s0018", "s0019", None}
