"""Retention and concurrency over a few hand-written sessions."""

from __future__ import annotations

from reelflow.operators import activity


def _watch(spark, rows):
    return spark.createDataFrame(rows, "session_id string, user_id string, day string, watch_duration_minutes int").selectExpr(
        "session_id", "user_id", "cast(day as date) watch_date", "watch_duration_minutes")


def test_viewers_count_again_after_a_month_away(spark):
    watch = _watch(spark, [("1", "a", "2024-01-31", 1), ("2", "a", "2024-03-01", 1), ("3", "b", "2024-01-02", 1),
                           ("4", "b", "2024-01-09", 1), ("5", None, "2024-02-01", 1), ("6", "c", None, 1)])
    got = {(str(r[0]), *r[1:]) for r in activity.viewer_retention(watch).collect()}
    assert got == {("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 2, 1, 2, 0.5)}


def test_sessions_that_meet_do_not_overlap_and_long_ones_carry_over(spark):
    watch = _watch(spark, [("a", "u", None, 30), ("b", "u", None, 10), ("long", "u", None, 200), ("none", "u", None, 0), (None, "u", None, 5)])
    deliveries = spark.createDataFrame(
        [("a", "2024-01-01 10:00:00"), ("a", "2024-01-01 10:20:00"), ("b", "2024-01-01 10:30:00"), ("long", "2024-01-01 09:59:00"),
         ("none", "2024-01-01 10:05:00"), ("", "2024-01-01 13:30:00")], "session_id string, t string").selectExpr(
        "session_id", "cast(t as timestamp) event_time")
    got = activity.peak_concurrency(watch, deliveries).selectExpr("hour(hour)", "sessions_started", "peak_sessions").collect()
    # The long session ends at 13:19, before the last one starts, but still runs at 13:00.
    assert {tuple(r) for r in got} == {(9, 1, 1), (10, 2, 2), (13, 1, 1)}


def test_no_sessions_give_no_rows(spark):
    watch = _watch(spark, []).cache()
    assert activity.viewer_retention(watch).isEmpty()
    assert activity.peak_concurrency(watch, spark.createDataFrame([], "session_id string, event_time timestamp")).isEmpty()
