"""Versions of a dimension's rows across snapshots. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from reelflow.contracts import TableContract
from reelflow.plans.history import history_table, load_history
from reelflow.sources import storage

PLANS = TableContract("plans", "id", (("id", "key"), ("price", "float"), ("note", "text")))
JUNE, JULY, AUGUST = dt.date(2024, 6, 1), dt.date(2024, 7, 1), dt.date(2024, 8, 1)


@pytest.fixture
def table(spark):
    return history_table(spark, f"{storage.work_dir(spark, 'test_history')}/plans", PLANS)


def frame(spark, rows):
    return spark.createDataFrame(rows, "id string, price float, note string, extra int").drop("extra")


def held(table):
    return {tuple(r) for r in table.read().collect()}


def test_versions_begin_and_end(spark, table):
    june = frame(spark, [("a", 1.5, None, 1), ("b", 2.0, "x", 1), ("c", None, "", 1), (None, 9.0, "n", 1)])
    july = frame(spark, [("a", 1.5, None, 1), ("b", 2.0, None, 1), ("d", 4.0, "new", 1), (None, 9.0, "n", 1)])
    assert load_history(table, june, JUNE) and load_history(table, july, JULY)
    want = {("a", 1.5, None, JUNE, None), ("b", 2.0, "x", JUNE, JULY), ("b", 2.0, None, JULY, None), ("c", None, "", JUNE, JULY),
            ("d", 4.0, "new", JULY, None), (None, 9.0, "n", JUNE, None)}
    assert held(table) == want
    for _ in range(2):
        assert not load_history(table, july, JULY) and held(table) == want
    assert not load_history(table, july, AUGUST)
    ended = [p for p in table.parts() if table.day_of(p) == JULY]
    assert load_history(table, july.limit(0), AUGUST)
    assert set(ended) <= set(table.parts()) and all(r[4] for r in held(table))
    assert load_history(table, june.limit(1), AUGUST)
    with pytest.raises(ValueError, match="2024-08-01"):
        load_history(table, june, JUNE)


def test_a_second_snapshot_of_a_day_corrects_it(spark, table):
    load_history(table, frame(spark, [("a", 1.0, "", 1)]), JUNE)
    load_history(table, frame(spark, [("a", 7.0, "", 1)]), JULY)
    load_history(table, frame(spark, [("a", 2.0, "", 1)]), JULY)
    assert held(table) == {("a", 1.0, "", JUNE, JULY), ("a", 2.0, "", JULY, None)}
