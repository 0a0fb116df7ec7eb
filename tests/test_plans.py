"""Physical plans: built-in expressions only, pruned scans, pre-aggregated title joins."""

from __future__ import annotations

import datetime as dt

import pytest

from reelflow.operators import marts
from reelflow.plans import queries as q
from reelflow.plans import stages
from reelflow.sources import storage


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def silver_path(spark, sf_small):
    path = f"{storage.work_dir(spark, 'test_plans')}/silver"
    landings = stages.read_landings(spark, storage.table_path(sf_small, "watch_history"),
                                    storage.table_path(sf_small, "watch_stream"))
    stages.clean_watch_history(spark, landings, path, dt.date(2024, 7, 1))
    return path


def test_no_python_udf_anywhere(spark, sf_small):
    for job in (q.merge_watch_landings, q.silver_key_audit, q.cast_failure_report, q.duplicate_key_conflicts,
                q.orphan_sessions):
        p = plan(job(spark, sf_small))
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_marts_read_only_their_columns(spark, silver_path):
    watch = stages.read_silver_watch(spark, silver_path)
    p = plan(marts.peak_hours(watch))
    assert "ReadSchema: struct<watch_duration_minutes:int>" in p
    p = plan(marts.user_engagement(watch))
    assert "ReadSchema: struct<user_id:string,watch_duration_minutes:int>" in p


def test_title_marts_aggregate_before_the_join(spark, silver_path, sf_small):
    watch = stages.read_silver_watch(spark, silver_path)
    movies = q.silver_movies(spark, sf_small)
    logical = marts.top_movies(watch, movies)._jdf.queryExecution().optimizedPlan().toString()
    join_at = logical.find("Join Inner")
    assert join_at >= 0
    assert "Aggregate [movie_id" in logical[join_at:]


def test_dedup_limits_rows_before_the_shuffle(spark, sf_small):
    p = plan(q.merge_watch_landings(spark, sf_small))
    assert "WindowGroupLimit" in p
