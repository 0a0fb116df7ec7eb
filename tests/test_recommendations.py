"""Recommended titles equal a plain ranking of the whole catalogue, and are watched later about as often as the most popular ones or more."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelflow.operators.recommendations import recommend_titles
from reelflow.plans import queries

WATCH, MOVIES = "user_id string, movie_id string", "movie_id string, title string, genre_primary string"


def ranked(watch, movies, count, caution):
    """Every new title scored for every viewer."""
    genre = {m: g for m, _, g in movies}
    pairs = {(u, m) for u, m in watch if u is not None and m in genre}
    viewers, total = Counter(m for _, m in pairs), Counter(u for u, _ in pairs)
    of_genre, own = Counter(genre[m] for _, m in pairs), Counter((u, genre[m]) for u, m in pairs)
    out = {}
    for u in total:
        scores = {m: n * (1 + own[u, genre[m]] / (caution * (of_genre[genre[m]] / len(pairs)))) * (caution / (total[u] + caution))
                  for m, n in viewers.items() if (u, m) not in pairs}
        out[u] = [(m, pytest.approx(scores[m])) for m in sorted(scores, key=lambda m: (-round(scores[m], 9), -viewers[m], m))[:count]]
    return out


@pytest.mark.parametrize("caution", [0.5, 30.0])
def test_equals_a_ranking_of_all_titles(spark, caution):
    pick = random.Random(5)
    movies = [(f"m{i}", f"Title {i}", pick.choice(["Drama", "War", "all", "", None])) for i in range(40)]
    watch = [(f"u{pick.randrange(25)}", f"m{int(pick.paretovariate(0.6)) % 45}") for _ in range(400)]
    watch += [("eager", f"m{i}") for i in range(38)] + [(None, "m1"), ("", "m2"), ("lost", "m99"), ("u1", None)]
    rows = recommend_titles(spark.createDataFrame(watch, WATCH), spark.createDataFrame(movies, MOVIES), 4, caution).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        got.setdefault(r.user_id, []).append((r.movie_id, r.score))
        assert r["rank"] == len(got[r.user_id]) and r.title == f"Title {r.movie_id[1:]}"
    assert got == {u: best for u, best in ranked(watch, movies, 4, caution).items() if best}


def test_viewers_watch_what_is_recommended(spark, sf_medium):
    watch = queries.silver_sessions(spark, sf_medium).where("user_id IS NOT NULL AND watch_date IS NOT NULL").selectExpr(
        "user_id", "movie_id", "watch_date < '2024-06-01' AS earlier").distinct()
    seen, later = {}, {}
    known = {r[0] for r in queries.silver_movies(spark, sf_medium).select("movie_id").collect()}
    for r in watch.collect():
        if r.movie_id in known:
            (seen if r.earlier else later).setdefault(r.user_id, set()).add(r.movie_id)
    popular = [m for m, _ in Counter(m for titles in seen.values() for m in titles).most_common()]
    got = {}
    for r in queries.recommend_titles(spark, sf_medium).collect():
        got.setdefault(r.user_id, set()).add(r.movie_id)
    assert got.keys() == seen.keys() and all(len(got[u]) == 10 and not got[u] & seen[u] for u in seen)
    judged = seen.keys() & later.keys()
    hits = sum(bool(got[u] & later[u]) for u in judged)
    plain = sum(bool({m for m in popular if m not in seen[u]} and set([m for m in popular if m not in seen[u]][:10]) & later[u]) for u in judged)
    print(f"{hits} of {len(judged)} viewers watched a recommended title; {plain} with the most popular ones")
    assert hits >= 0.9 * plain


def test_no_sessions(spark):
    assert recommend_titles(spark.createDataFrame([], WATCH), spark.createDataFrame([("m1", "One", "War")], MOVIES)).isEmpty()


def test_rows_of_viewers_are_not_dealt_out_by_place(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        found = recommend_titles(spark.createDataFrame([("u", "m")], WATCH), spark.createDataFrame([("m", "M", "War"), ("n", "N", "War")], MOVIES))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "hashpartitioning(user_id#" in plan and not re.search(r"hashpartitioning\(list#\d+L?, place#", plan)
