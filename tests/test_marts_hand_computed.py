"""Marts over a tiny, hand-computed pair of landings and catalogue.

The rows are made up for the test. s2 is in both landings, m9 is an orphan
title, s3 has blank minutes and s5 an unreadable date.
"""

from __future__ import annotations

import datetime as dt

import pytest

from reelflow.contracts import MOVIES
from reelflow.operators import marts
from reelflow.operators.cleaning import clean_table
from reelflow.plans import stages

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
RUN = dt.date(2024, 2, 1)

WATCH_COLS = ["session_id", "user_id", "movie_id", "watch_date", "device_type", "watch_duration_minutes",
              "progress_percentage", "action", "quality", "location_country", "is_download", "user_rating"]


def _session(sid, user, movie, day, minutes, progress, country):
    return {"session_id": sid, "user_id": user, "movie_id": movie, "watch_date": day, "device_type": "",
            "watch_duration_minutes": minutes, "progress_percentage": progress, "action": "", "quality": "",
            "location_country": country, "is_download": "", "user_rating": ""}


BATCH = [
    _session("s1", "u1", "m1", "2024-01-01", "30.9", "50.0", " usa "),
    _session("s2", "u1", "m2", "2024-01-02", "60", "100", "USA"),
    _session("s3", "u2", "m1", "2024-01-01", "", "25", "canada"),
]
STREAM = [
    _session("s2", "u1", "m2", "2024-01-02", "60", "100", "USA"),
    _session("s4", "u2", "m9", "2024-01-01", "45", "", ""),
    _session("s5", "u3", "m1", "bad", "10", "75", "  "),
]


@pytest.fixture(scope="module")
def silver(spark):
    batch = spark.createDataFrame([tuple(r[c] for c in WATCH_COLS) for r in BATCH], ", ".join(
        f"{c} string" for c in WATCH_COLS))
    # The stream landing has its columns reversed and one extra column.
    rev = list(reversed(WATCH_COLS)) + ["received_at"]
    stream = spark.createDataFrame([tuple([r[c] for c in reversed(WATCH_COLS)] + ["x"]) for r in STREAM],
                                   ", ".join(f"{c} string" for c in rev))
    watch = stages.merge_landings([batch, stream])
    movie_cols = [c for c, _ in MOVIES.rules]
    rows = [("m1", " Alpha ", "Drama", "7.5"), ("m1", " Alpha ", "Drama", "7.5"),
            ("m2", "Beta", "", "n/a"), ("m3", "Gamma", "Drama", "6.0")]

    def movie(mid, title, genre, rating):
        vals = {c: "" for c in movie_cols}
        vals.update(movie_id=mid, title=title, genre_primary=genre, imdb_rating=rating)
        return tuple(vals[c] for c in movie_cols)

    movies = spark.createDataFrame([movie(*r) for r in rows], ", ".join(f"{c} string" for c in movie_cols))
    return watch, clean_table(movies, MOVIES, RUN)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_silver_sizes(silver):
    watch, movies = silver
    assert watch.count() == 5
    assert movies.count() == 3


def test_user_engagement(silver):
    watch, _ = silver
    assert sorted(rows(marts.user_engagement(watch))) == [
        ("u1", 2, 90, 45.0, D2), ("u2", 2, 45, 45.0, D1), ("u3", 1, 10, 10.0, None)]


def test_top_movies(silver):
    watch, movies = silver
    assert rows(marts.top_movies(watch, movies)) == [("m2", "Beta", 60, 1), ("m1", "Alpha", 40, 3)]


def test_genre_popularity(silver):
    watch, movies = silver
    assert rows(marts.genre_popularity(watch, movies)) == [(None, 1, 60), ("Drama", 3, 40)]


def test_daily_marts(silver):
    watch, _ = silver
    assert rows(marts.daily_active_users(watch)) == [(None, 1, 10), (D1, 2, 75), (D2, 1, 60)]
    assert rows(marts.peak_hours(watch)) == [(None, 1, 10), (D1, 3, 75), (D2, 1, 60)]


def test_country_insights(silver):
    watch, _ = silver
    assert rows(marts.country_insights(watch)) == [("Usa", 2, 90), (None, 1, 45), ("", 1, 10), ("Canada", 1, None)]


def test_ratings_vs_popularity(silver):
    watch, movies = silver
    assert rows(marts.ratings_vs_popularity(movies, watch)) == [
        ("m1", "Alpha", 7.5, 3, 40), ("m2", "Beta", None, 1, 60), ("m3", "Gamma", 6.0, 1, None)]
    zero = rows(marts.ratings_vs_popularity(movies, watch, unwatched_views=0))
    assert zero[-1] == ("m3", "Gamma", 6.0, 0, None)


def test_completion_rate(silver):
    watch, _ = silver
    assert sorted(rows(marts.completion_rate(watch))) == [("m1", 50.0), ("m2", 100.0), ("m9", None)]


def test_orphans_and_unwatched(silver):
    watch, movies = silver
    assert rows(marts.orphan_sessions(watch, movies)) == [("m9", 1, 45, 1)]
    assert rows(marts.unwatched_movies(watch, movies)) == [("m3", "Gamma")]


def test_totals_reconcile(silver):
    watch, _ = silver
    (r,) = rows(marts.totals_reconcile(watch))
    assert r == (5, 5, 5, 5, 145, 145, 145, 145, True)
