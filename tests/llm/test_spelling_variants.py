"""Near words equal those of comparing all pairs; forms and roots follow from them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelflow.llm import spelling_variants as sv
from reelflow.sources.storage import work_dir


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        top = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return out


def random_words(seed: int) -> dict[str, int]:
    """Made-up words of few letters, many of them one edit apart, some of one repeated letter."""
    rng, words = random.Random(seed), {"aaaaa": 4, "aaaaaa": 9, "aaaaaaa": 30, "aaaabaaaa": 5, "aaaaabaaa": 5, "ééééé": 3, "éééé": 7, "ab𝒳cd": 3, "ab𝒳𝒳cd": 6}
    for _ in range(150):
        w = "".join(rng.choice("abcé") for _ in range(rng.randint(4, 8)))
        for _ in range(3):
            words[w] = rng.choice([3, 3, 4, 8, 20, 50, 200])
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abcé") + w[i:], w[:i] + rng.choice("abcé") + w[i + 1:]])
            if len(w) < 4:
                break
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_comparing_all_pairs(spark, seed):
    counts = random_words(seed)
    got = sv.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), work_dir(spark, "test-variants"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_force(counts)


def test_long_chains_reach_their_end(spark):
    chain = [(chr(97 + i) * i + "z" * (20 - i), 3 * 2**i) for i in range(12)]
    forms = spark.createDataFrame([(a[0], b[0]) for a, b in zip(chain, chain[1:])], "word string, form string")
    roots = sv.follow_forms(forms, work_dir(spark, "test-roots")).collect()
    assert len(roots) == 11 and {r.root for r in roots} == {chain[-1][0]}


def test_pivots_are_the_cheapest_pairs_apart():
    rng = random.Random(3)
    for _ in range(200):
        pairs = sorted({i: rng.randint(0, 9) for i in rng.sample(range(9), rng.randint(3, 8))}.items())
        ways = [c + d for i, c in pairs for j, d in pairs if j >= i + 2]
        i, j = sv.choose_pivots(pairs)
        assert j >= i + 2 and dict(pairs)[i] + dict(pairs)[j] == min(ways)


def test_runs_and_counts(spark):
    texts = spark.createDataFrame([("Größe, ÀÉ-x2Y",), (None,), ("",), ("GRößE größe größe",)], "text string")
    runs = texts.select(sv.letter_runs(F.col("text")).alias("r"))
    assert [r.r for r in runs.collect()] == [["größe", "ÀÉ", "x", "y"], [], [], ["größe"] * 3]
    assert sv.count_words(runs.select(F.explode("r").alias("word"))).collect() == [("größe", 4)]


def test_no_words(spark):
    assert sv.variants(spark.createDataFrame([], "word string, n bigint"), work_dir(spark, "test-variants")).collect() == []


def test_keys_of_stored_words_are_not_broadcast(spark):
    """A word has dozens of keys, so a small stored table of words may have more of them than Spark's driver can hold."""
    path = work_dir(spark, "test-words")
    spark.createDataFrame([("aaaaa", 3), ("aaaab", 9)], "word string, n bigint").write.parquet(path)
    near = sv.near_words(spark.read.parquet(path))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, near.collect())) == [("aaaaa", "aaaab", 9), ("aaaab", "aaaaa", 3)]
