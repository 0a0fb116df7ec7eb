"""Silver changes in one step, keeps its versions, takes corrections, and refuses to grow while damaged. Session rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

from reelflow.contracts import RAW_WATCH_SCHEMA
from reelflow.plans import stages
from reelflow.sources import storage

FIRST, LATER = dt.date(2024, 7, 1), dt.date(2024, 7, 2)


def frame(spark, rows):
    """Rows of (session id, day, minutes)."""
    return spark.createDataFrame([(s, "u1", "m1", day, "TV", m, "50", "play", "HD", "USA", "no", "") for s, day, m in rows], RAW_WATCH_SCHEMA)


ROWS = [("s1", "2024-01-01", "10"), ("s2", "2024-01-01", "20"), ("s3", "2024-01-02", "30"), ("s4", None, "40"), ("", "2024-01-03", "50")]


@pytest.fixture
def path(spark):
    path = f"{storage.work_dir(spark, 'test_upkeep')}/silver"
    stages.clean_watch_history(spark, {"batch": frame(spark, ROWS)}, path, FIRST)
    return path


def held(spark, path):
    rows = stages.read_silver_watch(spark, path).collect()
    return {r.session_id: (str(r.watch_date), r.watch_duration_minutes, r.ingestion_date) for r in rows} if len(rows) == len({r.session_id for r in rows}) else rows


def spoil(path, part):
    for file in Path(path, part).glob("part-*"):
        file.write_text("not a table")
        Path(path, part, f".{file.name}.crc").unlink()


@pytest.mark.parametrize("mode", [stages.APPEND_NEW, stages.APPEND_ALL])
def test_cleaning_refuses_unreadable_silver(spark, path, mode):
    part = min(stages.silver_versions(spark, path).parts())
    spoil(path, part)
    files = Counter(Path(path).rglob("*"))
    with pytest.raises(storage.UnreadableTable):
        stages.clean_watch_history(spark, {"batch": frame(spark, [("s7", "2024-01-01", "1")])}, path, LATER, mode)
    assert Counter(Path(path).rglob("*")) == files


def test_nothing_new_writes_nothing(spark, path):
    files = Counter(Path(path).rglob("*"))
    assert not stages.clean_watch_history(spark, {"batch": frame(spark, ROWS)}, path, LATER)
    assert Counter(Path(path).rglob("*")) == files


def test_silver_written_without_versions_is_taken_over(spark, path):
    plain = f"{path}/plain"
    rows = stages.read_silver_watch(spark, path)
    storage.write_by_day(rows, plain, "overwrite")
    assert held(spark, plain) == held(spark, path)
    assert stages.clean_watch_history(spark, {"batch": frame(spark, [*ROWS, ("s8", "2024-01-01", "8")])}, plain, LATER)
    assert held(spark, plain) == held(spark, path) | {"s8": ("2024-01-01", 8, LATER)}
