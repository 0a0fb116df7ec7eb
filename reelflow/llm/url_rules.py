"""Allow and block rules for page addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits that the filter spends per rule, and those set for a rule inside its 64-bit block.
BITS_PER_RULE = 32
PROBES = 4


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(host, path), blocks).cast("int")


def _bits(host: Column, path: Column) -> Column:
    """The bits of a key inside its block, taken from a second hash."""
    spread = F.xxhash64(path, host)
    places = [F.shiftrightunsigned(spread, 6 * n).bitwiseAND(F.lit(63)).cast("int") for n in range(PROBES)]
    one = F.lit(1).cast("long")
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, place) for place in places])


def bloom_filter(rules: DataFrame) -> DataFrame:
    """One row: ``blocks`` (64-bit blocks of the filter) and how many labels and path characters the rules have."""
    spec = rules.agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") * BITS_PER_RULE / 64)).cast("long").alias("n"),
        F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.collect_set(F.length("rule_path")).alias("path_sizes"))
    n_blocks = spec.select("n").scalar()
    used = rules.groupBy(_block(F.col("rule_host"), F.col("rule_path"), n_blocks).alias("block")).agg(
        F.bit_or(_bits(F.col("rule_host"), F.col("rule_path"))).alias("bits"))
    every = spec.select(F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("block"))
    blocks = every.join(used, "block", "left").agg(F.sort_array(F.collect_list(
        F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("b"))
    return blocks.select(F.col("b.bits").alias("blocks"), spec.select("labels").scalar().alias("labels"),
                         spec.select("path_sizes").scalar().alias("path_sizes"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Judge each page address by the longest rule that fits it.

    ``rules`` has rule_host, rule_path and rule_verdict; a rule fits its host and all
    subdomains where the address's path starts with the rule's path. Of equally
    long rules, the one with the longer host wins. Rules with a null part are ignored.

    Every address is cut into the (host, path) keys that the rules could list. A blocked
    Bloom filter of the listed keys, one 64-bit block for each key, drops nearly all keys without a
    rule; a hash join with the rules removes the false positives. The filter
    takes ``BITS_PER_RULE`` bits per rule. Each distinct address is judged
    once, so an address that fills a third of the table costs one lookup.

    Returns one row per input row: id, host, path, rule (host and path; null if
    none fits) and verdict. Null addresses and those without ``://`` have an empty host
    and path. Other columns are not read, and may have any name.
    """
    pages = pages.select(F.col(id_column), F.col(url_column).alias("_url"))
    rules = rules.select(F.lower("rule_host").alias("rule_host"), "rule_path", "rule_verdict").dropna()
    bloom = bloom_filter(rules)
    blocks, labels, path_sizes = (bloom.select(c).scalar() for c in ("blocks", "labels", "path_sizes"))

    urls = pages.select("_url").where("_url IS NOT NULL").distinct().select(
        "_url", F.split(host_of(F.col("_url")), r"\.").alias("parts"), path_of(F.col("_url")).alias("path"),
        labels.alias("labels"), path_sizes.alias("sizes"))
    hosts = F.transform(F.filter("labels", lambda n: n <= F.size("parts")),
                        lambda n: F.array_join(F.slice("parts", F.size("parts") - n + 1, n), "."))
    keys = urls.select("_url", "path", "sizes", F.explode(hosts).alias("rule_host")).select(
        "_url", "rule_host", F.explode(F.transform(
            F.filter("sizes", lambda n: n <= F.length("path")), lambda n: F.left("path", n))).alias("rule_path"))
    bits = _bits(F.col("rule_host"), F.col("rule_path"))
    listed = F.get(blocks, _block(F.col("rule_host"), F.col("rule_path"), F.size(blocks).cast("long")))
    hits = keys.where(listed.bitwiseAND(bits) == bits)
    best = hits.join(rules, ["rule_host", "rule_path"]).groupBy("_url").agg(F.max(F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    return pages.join(best, "_url", "left").select(
        id_column, host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
