"""Roles recovered from raw transcripts equal the best of all ways to label their lines. All turns are made up for the test."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from reelflow.llm import transcripts as tr


def chats(n: int, turns: int, seed: int) -> list[tuple]:
    """Chats whose turns mostly carry a marker; users ask, assistants answer at length."""
    rng, out = random.Random(seed), []
    for i in range(n):
        rows = []
        for t in range(turns):
            role = ("user", "assistant")[t % 2]
            text = f"Can you explain point {t}?" if role == "user" else f"Point {t} follows from the one before. " * 3 + "\n\nThat is all."
            rows.append((role, ("", {"user": "User: ", "assistant": "Bot: "}[role])[rng.random() < 0.85] + text))
        out.append((i, rows))
    return out


def model_of(spark):
    known = spark.createDataFrame(chats(80, 6, 1), "id int, turns array<struct<role: string, raw: string>>")
    return tr.fit(F.col("turns"), known)


def test_long_transcripts_are_parsed_whole(spark):
    long = spark.createDataFrame(chats(3, 200, 2), "id int, turns array<struct<role: string, raw: string>>")
    got = long.select(tr.parse_transcript(F.array_join("turns.raw", "\n"), model_of(spark)).alias("p")).select("p.*").collect()
    for r in got:
        assert r.roles == ["user", "assistant"] * 100
        assert r.texts[1].endswith("\n\nThat is all.") and r.rendered.count("<|end|>") == 200


def test_states_are_the_likeliest_of_all_paths(spark):
    model, rng = model_of(spark), np.random.default_rng(5)
    for _ in range(10):
        seen = rng.integers(0, tr.N_SEEN, 5).tolist()

        def chance(path):
            return model.first[path[0]] + sum(model.step[a, b] for a, b in zip(path, path[1:])) + sum(model.shows[s, x] for s, x in zip(path, seen))

        best = max(chance(p) for p in product(range(2 * len(tr.ROLES)), repeat=5))
        assert abs(chance(model._states(seen)) - best) < 1e-9


def test_lines_to_learn_from():
    turns = [{"role": "user", "raw": "One\n\n two"}, {"role": None, "raw": "three"}, {"role": "assistant", "raw": None}, {"role": "assistant", "raw": "A: four"}]
    got = tr.labelled_lines(turns)
    assert [(r["state"], r["before"]) for r in got] == [(2, None), (3, 2), (-1, 3), (4, -1)]
    assert got[1]["seen"] == tr.observe(" two", True)[0]


def test_empty_transcripts(spark):
    rows = spark.createDataFrame([(None,), ("",), (" \n ",)], "t string")
    assert all(r.p.roles == [] and r.p.rendered == "" for r in rows.select(tr.parse_transcript(F.col("t"), model_of(spark)).alias("p")).collect())
