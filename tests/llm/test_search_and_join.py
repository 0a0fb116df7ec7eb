"""Vector search, address rules, near-copy groups and transcripts against plain computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelflow.llm import jaccard_join, transcripts, url_rules, vector_search


def test_search_equals_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    rng = random.Random(1)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(500)]
    rows += [(500 + i, list(rows[i][1])) for i in range(40)]  # equal vectors tie
    odd = [(900, None), (910, []), (920, [0.1, None, 0.3, 0.0, 0.0, 0.0]), (930, [float("nan")] * 6), (940, [math.inf] + [0.0] * 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<float>, score string")
    got = vector_search.largest_products(table.repartition(3), F.col("vec_id") % 10 == 0, 5, f"{tmp_path}/v").collect()
    stored = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.where("vec_id < 900").collect()}
    want = []
    for q in (i for i in stored if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(stored[q], v)), i) for i, v in stored.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_with_few_or_no_rows(spark, tmp_path):
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in vector_search.largest_products(two, F.col("vec_id") == 0, 5, f"{tmp_path}/a").collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.largest_products(two.limit(0), F.lit(True), 5, f"{tmp_path}/b").collect() == []


def test_longest_address_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), (None, "/", "block")],
                                  "rule_host string, rule_path string, rule_verdict string")
    cases = {"http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "https://b.net/x": ("b.net", "/x", "net/", "block"), "https://b.net?x": ("b.net", "", None, "allow"),
             "x://example.com/de/#f": ("example.com", "/de/", "example.com/de/", "block"),
             "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
             "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "http://x/" + "a." * 20000: ("x", "/" + "a." * 20000, None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*cases, *cases])], "page_id int, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate([*cases.values(), *cases.values()]))
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def groups_by_hand(rows, percent, n):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("percent, words", [(90, 3), (80, 5)])
def test_near_groups_equal_all_pairs(spark, tmp_path, percent, words):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "one two"), (6, "a b c"), (7, "A b  c")]
    for base in range(12):
        text = rng.choices(vocabulary, k=rng.choice((9, 11, 12, 25, 60, 150, 400)))
        for _ in range(rng.choice((1, 4, 25))):  # copies with more and more edits, so that links form chains
            own = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            text = own if rng.random() < 0.5 else text
            rows.append((len(rows), " ".join(own[: len(own) - rng.randint(0, len(own) // 12)])))
    shared = " ".join(rng.choices(vocabulary, k=60))  # a passage that many unlike texts hold
    rows += [(len(rows) + i, shared + " " + " ".join(rng.choices(vocabulary, k=rng.randint(5, 60)))) for i in range(40)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n_shingles int").repartition(3)
    got = jaccard_join.near_groups(table, f"{tmp_path}/g", percent, words).collect()
    assert {tuple(r) for r in got} == groups_by_hand(rows, percent, words) and len(got) == len(rows)


def test_repeated_ids_lose_no_text_and_no_link(spark, tmp_path):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (1, b), (2, a + " end"), (3, b + " end"), (5, c), (4, c + " end"), (5, d), (None, d + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, a), (1, b), (4, c + " end"), (5, d)]
    groups = jaccard_join.near_groups(docs.where("doc_id < 4"), f"{tmp_path}/r").collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1)]


def test_near_groups_of_nothing(spark, tmp_path):
    assert jaccard_join.near_groups(spark.createDataFrame([], "doc_id bigint, text string"), f"{tmp_path}/n").collect() == []


def test_roles_are_recovered_from_markers_and_order(spark):
    # Made-up chat turns.
    chats, n = [], 0
    for conv in range(30):
        turns = []
        for role in ("user", "assistant", "user", "assistant"):
            name = {"user": "User: ", "assistant": "AI: "}[role] if (conv + n) % 7 else ""
            turns.append((role, name + ("Why is this so?" if role == "user" else "Because it is as it is.\nBecause it is as it is.")))
            n += 1 + (role == "assistant")
        chats.append((turns,))
    model = transcripts.fit(F.col("turns"), spark.createDataFrame(chats, "turns array<struct<role: string, raw: string>>"))
    raw = "Human: Why so?\nAI: Because.\nIt is.\nAnd now?\nBot: Now too.\nSo it is."
    table = spark.createDataFrame([(1, raw), (2, None), (3, " \n"), (4, raw)], "conv_id int, transcript string")
    got = {r.conv_id: r.p for r in table.select("conv_id", transcripts.parse_transcript(F.col("transcript"), model).alias("p")).collect()}
    assert got[1] == got[4] and got[1].roles == ["user", "assistant", "user", "assistant"]
    assert got[1].texts == ["Why so?", "Because.\nIt is.", "And now?", "Now too.\nSo it is."]
    assert got[1].rendered.startswith("<|user|>\nWhy so?\n<|end|>\n<|assistant|>\n")
    assert got[2].roles == got[3].roles == [] and got[2].rendered == ""


def test_blank_lines_within_a_turn_stay():
    # Made-up chat turns. The model knows only that a marker starts a turn.
    shows = np.full((6, transcripts.N_SEEN), -9.0)
    for state in range(6):
        for seen in range(transcripts.N_SEEN):
            if seen // 12 == (1 + state // 2 if state % 2 == 0 else 0):
                shows[state, seen] = 0
    step = np.array([[0.0 if b % 2 == 0 or b // 2 == a // 2 else -99.0 for b in range(6)] for a in range(6)])
    model = transcripts.RoleModel(np.zeros(6), step, shows)
    got = model.parse("User: One.\n\n\nTwo.\n\nAI: Three.\n \nFour.")
    assert got["roles"] == ["user", "assistant"] and got["texts"] == ["One.\n\n\nTwo.", "Three.\n \nFour."]
