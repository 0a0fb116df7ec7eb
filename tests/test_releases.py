"""Marts follow changes of silver, are released together, and stay as they were when silver fails a check. Session rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from reelflow.contracts import RAW_WATCH_SCHEMA
from reelflow.operators import marts
from reelflow.plans import releases, stages
from reelflow.plans.layout import Layout
from reelflow.sources import storage
from tests.compare import same_multiset, spark_rows

DAY = dt.date(2024, 7, 1)


def sessions(spark, rows):
    """Rows of (session id, user, title, day, minutes, progress, country)."""
    return spark.createDataFrame([(s, u, m, d, "TV", n, p, "play", "HD", c, "no", "") for s, u, m, d, n, p, c in rows], RAW_WATCH_SCHEMA)


ROWS = [
    ("s1", "u1", "m2", "2024-01-01", "10", "10", "usa"), ("s2", "u1", "m2", "2024-01-09", "20", "30.1", "usa"), ("s3", "u2", "m4", "2024-01-01", "", "", ""),
    ("s4", "", "m9", None, "5", "1e39", "peru"), ("s5", "u3", "", "2024-01-02", "7", "50", "peru"), ("s6", "u2", "m2", "2024-01-01", "1", "0.7", "usa"),
]
LATER = [
    ("s2", "u1", "m4", "2024-01-01", "", "2", "chad"),  # the user's latest day goes, and so does 9 January
    ("s4", "u4", "m9", None, "5", "3", "peru"), ("s7", "u2", "m4", "2024-01-02", "8", "9", ""), ("s8", "u5", "m4", "2024-02-01", "8", "9", "usa"),
]


@pytest.fixture
def layout(spark):
    layout = Layout(storage.work_dir(spark, "test_releases"))
    titles = [("m2", "Two", "Drama", "7.5"), ("m4", "Four", "", ""), ("m6", "Six", "War", "1")]
    storage.write_snapshot(spark.createDataFrame(titles, "movie_id string, title string, genre_primary string, imdb_rating string"), layout.bronze_movies)
    storage.write_snapshot(spark.createDataFrame([("u1",), ("u2",)], "user_id string"), layout.bronze_users)
    storage.write_snapshot(sessions(spark, ROWS), layout.batch_landing)
    stages.silver_cleaning(spark, layout, DAY)
    return layout


def require_marts_of_silver(spark, layout):
    watch = stages.read_silver_watch(spark, layout.silver("watch_history"))
    movies = spark.read.parquet(layout.silver("movies"))
    want = marts.all_marts(watch, movies) | {"mart_freshness": marts.freshness(watch, movies)}
    for name, df in want.items():
        got = spark.table(f"{storage.GOLD_DATABASE}.{name}")
        assert got.dtypes == df.dtypes, name
        same, difference = same_multiset(spark_rows(got), spark_rows(df))
        assert same, f"{name}: {difference}"


def test_failed_checks_keep_the_old_marts(spark, layout):
    def run(**allowed):
        return {r.check_name: (r.measured, r.passed, r.published) for r in releases.gated_refresh(spark, layout, DAY, allowed).collect()}

    assert run() == {"repeated_keys": (0.0, True, False), "unknown_titles": (2 / 6, False, False), "lost_rows": (0.0, True, False)}
    assert releases.MartReleases(spark, layout).newest() is None
    assert run(unknown_titles=0.4)["lost_rows"] == (0.0, True, True)
    require_marts_of_silver(spark, layout)
    storage.write_snapshot(spark.createDataFrame([("u1",)], "user_id string"), layout.bronze_users)
    assert run(unknown_titles=0.4) == {"repeated_keys": (0.0, True, False), "unknown_titles": (2 / 6, True, False), "lost_rows": (0.5, False, False)}
    assert releases.MartReleases(spark, layout).newest().number == 1


def test_a_warehouse_without_sessions_has_empty_marts(spark):
    layout = Layout(storage.work_dir(spark, "test_releases_empty"))
    storage.write_snapshot(spark.createDataFrame([], "movie_id string, title string, genre_primary string, imdb_rating float, ingestion_date date"), layout.silver("movies"))
    storage.write_snapshot(spark.createDataFrame([], "user_id string"), layout.silver("users"))
    table = releases.MartReleases(spark, layout)
    assert table.measure() == {"repeated_keys": 0.0, "unknown_titles": 0.0, "lost_rows": 0.0}
    assert [table.publish().number, table.publish().number] == [1, 2]
    assert all(df.isEmpty() for df in table.read(2).values())
