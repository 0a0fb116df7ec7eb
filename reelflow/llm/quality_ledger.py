"""A ledger of text quality rules: every rule is measured once, policies are applied later.

Each document gets its measurements and one integer whose bits tell which rules it
fails. A policy is a set of rules, so choosing another one, or asking what each
rule contributes, reads the ledger and not the texts.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

# Rules in the order of their bits: name and the condition under which a document fails.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 70 * n_lines"),
    ("exclamations", "10 * n_exclamations > 3 * n_words"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)
# Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(name for name, _ in RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in set(rules))


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _repeated(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are compared by 64-bit hashes. Sorting (hash, place) pairs puts equal
    windows side by side; the places of those are sorted again, and each covers
    three words or those up to the next such place.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def places(pairs: Column) -> Column:
        same = F.filter(pairs, lambda p, k: F.coalesce(p["h"] == F.get(pairs, k + 1)["h"], F.lit(False))
                        | F.coalesce(p["h"] == F.get(pairs, k - 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda p: p["i"]))

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            _let(pairs, lambda p: _let(places(p), covered)))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(hashes, count))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct column ``ledger``: the measurements and ``failed``, one bit for each failed rule.

    Words are the runs between ASCII white space. Null and empty texts have no words and lines. All other
    columns, whatever their names, stay as they are but for an earlier ``ledger``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")

    measured = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated(w).cast("long").alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    facts = F.struct(measured.alias("w"), by_line.alias("l"), (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                     (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"))

    def entry(f: Column) -> Column:
        values = {"n_words": f["w"]["n_words"], "word_chars": f["w"]["word_chars"], "n_symbols": f["n_symbols"],
                  "n_lines": f["l"]["n_lines"], "n_dup_lines": f["l"]["n_dup_lines"],
                  "n_repeat_words": f["w"]["n_repeat_words"], "n_exclamations": f["n_exclamations"]}
        return F.struct(*[v.alias(k) for k, v in values.items()])

    names = [c for c in docs.columns if c != "ledger"]
    # A filter on the ledger can't move below explode, and so doesn't repeat the measuring for each rule it reads.
    held = docs.select(*[F.col(f"`{c}`") for c in names], F.explode(F.array(_let(facts, entry))).alias("ledger"))
    failed = reduce(Column.bitwiseOR, [
        F.when(_condition(rule), F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, (_, rule) in enumerate(RULES)])
    return held.withColumn("ledger", F.col("ledger").withField("failed", failed))


def _condition(rule: str) -> Column:
    return F.expr(re.sub(r"\b([a-z]\w+)\b", r"ledger.\1", rule))


def passes(policy: str) -> Column:
    """Whether a measured document fails none of the policy's rules."""
    return F.col("ledger.failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def ablation(measured: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that it alone rejects.

    Counts are summed before they are shuffled; an empty ledger counts 0 for each rule.
    """
    failed = F.col("ledger.failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long"))
    counts = measured.agg(*[f for rule in POLICIES[policy] for f in (
        F.count_if(failed.bitwiseAND(F.lit(rule_mask((rule,))).cast("long")) != 0).alias(f"{rule}_all"),
        F.count_if(failed == rule_mask((rule,))).alias(f"{rule}_only"))])
    return counts.select(F.explode(F.array(*[F.struct(
        F.lit(rule).alias("rule"), F.col(f"{rule}_all").alias("n_failed"), F.col(f"{rule}_only").alias("n_only_this"))
        for rule in POLICIES[policy]])).alias("r")).select("r.*")
