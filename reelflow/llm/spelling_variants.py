"""Spelling variants: words that differ in one letter, each led to its most frequent relative.

Comparing all pairs of words isn't needed. Of every word the rarest letter pairs are indexed, and two of them
that don't overlap, its pivots, are looked up. One changed letter spoils one pivot at most; the other is still in the
related word, and so is all that stands on one side of it, as the change is on the other side. Words that agree in
what must be the same, and in their length, give or take one, are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import inf
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letter pairs are counted in this many buckets, so that the counts stay small in any alphabet.
BUCKETS = 1 << 16

KEYS = pa.struct([("last", pa.int64()), ("keys", pa.list_(pa.string()))])
KEYS_DDL = "struct<last: bigint, keys: array<string>>"


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters in order, with A to Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def count_words(runs: DataFrame, column: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the words that are long and frequent enough; nulls don't count."""
    return runs.where(F.char_length(column) >= least_length).groupBy(F.col(column).alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def choose_pivots(pairs: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two letter pairs, apart by two or more, with the least total count.

    ``pairs`` holds (place, count) by place. The cheapest pair of each place builds on the cheapest
    single one that ends before it.
    """
    best, single, behind = (inf,), (inf,), 0
    for place, count in pairs:
        while pairs[behind][0] <= place - 2:
            single = min(single, pairs[behind][::-1])
            behind += 1
        best = min(best, (count + single[0], *single[1:], place))
    return best[1:]


def shared_parts(word: str, place: int, size: int) -> list[str]:
    """What the word has in common with one of ``size`` letters, one edit away, that has the letter pair at ``place`` too.

    The edit is on one side of the pair. If that side is long, one half of it is left as it is as well.
    """
    before, after, out = word[:place], word[place + 2:], []
    for side, changed, kept in (("<", after, word[:place + 2]), (">", before, word[place:])):
        length = size - len(kept)
        halves = ((length // 2, 0), (0, length - length // 2)) if length > 3 else ((0, 0),)
        if length >= 0:
            out += [f"{size}{side}{kept}|{changed[:head]}|{changed[len(changed) - tail:]}" for head, tail in halves]
    return out


def rare_pairs(word: str, counts: dict[int, int]) -> tuple[int, list[tuple[int, int]]]:
    """Rank of the word's third rarest letter pair, and (place, count) of all pairs up to that rank."""
    buckets = [crc32(word[i:i + 2].encode()) % BUCKETS for i in range(len(word) - 1)]
    ranks = [counts[b] * BUCKETS + b for b in buckets]
    last = sorted(ranks)[2]
    return last, [(i, rank // BUCKETS) for i, rank in enumerate(ranks) if rank <= last]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of words, both ways, that differ by one letter put in, left out or replaced.

    ``words`` has distinct words of four letters or more and their count ``n``.
    """
    # Words take little room but much work, so they are dealt out by number, not by size.
    words = words.repartition(4 * words.sparkSession.sparkContext.defaultParallelism, "word")
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substr("word", i, F.lit(2))))
    counts = {r["b"]: r["c"] for r in words.select(pair.alias("p")).groupBy(
        (F.crc32(F.col("p").cast("binary")) % BUCKETS).alias("b")).agg(F.count("*").alias("c")).collect()}

    def keyed(keys_of: Callable[[str, list], list[str]]) -> DataFrame:
        @F.arrow_udf(KEYS_DDL)
        def keys(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                found = [(word, *rare_pairs(word, counts)) for word in column.to_pylist()]
                yield pa.array([{"last": last, "keys": keys_of(word, pairs)} for word, last, pairs in found], KEYS)

        return words.select("word", "n", keys("word").alias("k")).select("word", "n", "k.last", F.explode("k.keys").alias("key")).select(
            "word", "n", "last", F.xxhash64("key").alias("key"))

    indexed = keyed(lambda word, pairs: [part for i, _ in pairs for part in shared_parts(word, i, len(word))])
    looked_up = keyed(lambda word, pairs: [part for i in choose_pivots(pairs) for size in range(len(word) - 1, len(word) + 2)
                                           for part in shared_parts(word, i, size)])
    # A word finds those whose indexed pairs reach as far as its own; the others find it. Spark takes the many keys of a word
    # for as few rows as the words themselves, and would gather them on its driver for a broadcast. coalesce() saves a check
    # for nulls, for which all keys would be worked out twice.
    found = looked_up.alias("a").hint("merge").join(indexed.alias("b"), F.expr("a.key = b.key AND coalesce(a.last <= b.last, false)")).where(
        "levenshtein(a.word, b.word, 1) = 1")
    both = F.explode(F.array(F.expr("struct(a.word, b.word AS near, b.n AS near_n)"), F.expr("struct(b.word, a.word AS near, a.n AS near_n)")))
    return found.select(both.alias("p")).select("p.*").distinct()


def follow_forms(forms: DataFrame, path: str) -> DataFrame:
    """(word, root): where each word's chain of forms ends. ``forms`` has (word, form), both filled, without circles.

    Every round doubles the steps taken, and is written below ``path``.
    """
    spark, steps, turn = forms.sparkSession, forms.select("word", F.col("form").alias("root")), 0
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(
            f"{path}/{turn}")
        done = spark.read.parquet(f"{path}/{turn}")
        steps, turn = done.select("word", "root"), turn + 1
        if done.where("moved").isEmpty():
            return steps


def variants(words: DataFrame, path: str) -> DataFrame:
    """Each word's form and root, with ``n_near``, its number of near words.

    ``words`` has distinct words of four letters or more (``word``) and their count ``n``. The form is the most
    frequent near word, of equals the first in code-point order, if it is at least twice as frequent; else null. The root
    is the last form on the way, or the word itself. Intermediate tables are written below ``path``.
    """
    spark = words.sparkSession
    words.write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("top"))
    leads = -F.col("top.minus") >= 2 * F.col("n")
    words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("top.minus")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = follow_forms(forms.where("form IS NOT NULL").select("word", "form"), f"{path}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
