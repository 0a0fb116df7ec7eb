"""Exact groups of documents whose sets of word n-grams are nearly equal.

Jaccard distance is a metric, and the join relies on that three times. Unrelated texts lie
at distance 1 from any whole document, so no pivot document can tell their regions apart. The set
of shingles is therefore cut by hash into more parts than two linked
documents can differ in: they must agree on at least one part, and all documents that agree on a part form
the region of that part. Documents near a bound of the size classes are
replicated to the class below, as a linked partner may lie there.

Texts that share a passage may also agree on a part. Each region is therefore ordered around pivots by the Hamming
distance of small parity sketches, a metric that never exceeds the number of shingles in which two sets differ.
Documents far from a pivot can't link to those close to it; documents at the boundary belong to both sides.
Only the remaining pairs of document and pivot are compared in full. What these leave open is joined again in
cells of similar set sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CACHED_WORDS = 500_000
CLASS_RATIO = 1.5
SPARE_PARTS = 1
CHUNK_ROWS = 256
CLASSES = pa.list_(pa.struct([("high", pa.int32()), ("sketch", pa.binary()), ("regions", pa.list_(pa.int64()))]))


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """Sets of 64-bit shingle hashes of texts, with A-Z in lower case and words between ASCII white space."""

    def __init__(self, n: int):
        self._n, self._words = n, {}
        self._odd = _mix(np.arange(1, n + 2, dtype=np.uint64)) | np.uint64(1)

    def of(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes; a text with fewer than ``n`` words is one shingle, one without words none."""
        words = text.encode().lower().split() if text else []
        if not words:
            return np.zeros(0, np.uint64)
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        known = self._words
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self._n, len(codes))
        total = np.full(len(codes) - width + 1, 0, np.uint64) + _mix(np.array([width], np.uint64))
        for k in range(width):
            total += _mix(codes[k:len(codes) - width + 1 + k]) * self._odd[k]
        return np.unique(_mix(total))


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit hash of the whole set."""
    return int(_mix(np.array([_mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def differing(size: int, percent: int) -> int:
    """Most shingles that two linked sets can differ in if the smaller has ``size``."""
    return size * (100 - percent) // percent


def parity_sketch(shingles: np.ndarray, bits: int) -> bytes:
    """For each of ``bits`` hash buckets, whether it holds an odd number of shingles."""
    bucket = ((shingles & np.uint64(0xFFFFFFFF)) * np.uint64(bits)) >> np.uint64(32)
    return np.packbits((np.bincount(bucket.astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def size_classes(shingles: np.ndarray, percent: int) -> list[tuple[int, bytes, np.ndarray]]:
    """(bound, sketch, keys of the parts) for each class of sizes in which a set may have partners.

    Two different linked sets have a class in common, that of the smaller one, and there at least one key. A
    class has one part more than a linked pair can differ in, and ``SPARE_PARTS`` besides, so that an equal part with
    content exists; sets with more empty parts than that also get keys for these.
    """
    size, low, classes = len(shingles), 1, []
    while low <= size:
        high = max(low + 1, int(low * CLASS_RATIO))
        # The smaller one of a linked pair, of this class, may have this size or a little less.
        if -(-size * percent // 100) < high and differing(size, percent):
            parts = differing(high - 1, percent) + 1 + SPARE_PARTS
            part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            edge = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            sums = np.append(np.uint64(0), np.cumsum(_mix(shingles + np.uint64(parts)), dtype=np.uint64))[edge]
            content = np.diff(edge) > 0
            place = _mix(np.arange(parts, dtype=np.uint64) + np.uint64(low << 32))
            key = _mix((sums[1:] - sums[:-1]) ^ place)
            keys = key if parts - content.sum() > SPARE_PARTS else key[content]
            classes.append((high, parity_sketch(shingles, -(-high // 32) * 64), keys.view(np.int64)))
        low = high
    return classes


class Pivots:
    """Pivots of one region, and which of them are known to belong together."""

    def __init__(self, reach: int):
        self._reach, self._ids, self._group = reach, [], np.zeros(8, np.int64)
        self._sketches = None

    def place(self, set_id: int, sketch: bytes) -> Iterator[tuple[int, int]]:
        """Pairs that tie a set to all pivots near which it may have partners.

        Partners are at most ``reach`` apart. A set within reach of a pivot has all its partners within twice
        the reach of that pivot, and these are tied to it too. A set without such a pivot becomes one.
        """
        own, n = np.frombuffer(sketch, np.uint64), len(self._ids)
        if self._sketches is None:
            self._sketches = np.zeros((8, len(own)), np.uint64)
        apart = np.bitwise_count(self._sketches[:n] ^ own).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(apart <= 2 * self._reach)
        for k in near:
            if k == near[0]:
                yield set_id, self._ids[k]
            elif self._group[k] != self._group[near[0]]:
                yield self._ids[k], self._ids[near[0]]
                self._group[:n][self._group[:n] == self._group[k]] = self._group[near[0]]
        if not n or apart.min() > self._reach:
            if n == len(self._group):
                self._group = np.concatenate([self._group, np.zeros_like(self._group)])
                self._sketches = np.concatenate([self._sketches, np.zeros_like(self._sketches)])
            self._ids.append(set_id)
            self._sketches[n], self._group[n] = own, self._group[near[0]] if len(near) else n


def _saved(df: DataFrame, path: str) -> DataFrame:
    """The table written to shared storage and read again, so that lost executors cost no earlier step."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, path: str) -> DataFrame:
    """(node, root) for every node of the (a, b) links but the roots; a root is the smallest node of its component.

    Alternates between linking each node's larger and smaller neighbours to its
    smallest one, until every component is a star. Work tables go below ``path``.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for step in count():
        edges = _saved(edges, f"{path}/{step}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("a", "m")).distinct()


def _links_beyond_pivots(first: DataFrame, bodies: DataFrame, percent: int, path: str) -> DataFrame:
    """(a, b) links between documents that the comparisons with their pivots leave open.

    ``first`` has set_id, pivot and linked. Sets tied by pivots form a family, which holds all their partners. Where all of
    a family link to their pivots, nothing is left to do. Any other family is ordered by set size and cut into
    chunks. By the triangle inequality for the distance to a set that holds all others, linked sets have
    similar sizes, so only chunks of similar sizes are compared, and each pair of chunks is one bounded
    task. A task returns a spanning forest of its links, not all pairs.
    """
    others = components(first.select(F.col("set_id").alias("a"), F.col("pivot").alias("b")), f"{path}/families")
    family = others.union(others.select("root", "root").distinct()).toDF("set_id", "family")
    unsettled = first.where("NOT linked").join(family, "set_id").select("family").distinct()
    by_size = Window.partitionBy("family").orderBy("size", "set_id")
    left = _saved(
        family.join(unsettled, "family").join(bodies.select("set_id", F.octet_length("body").alias("size")), "set_id")
        .withColumn("chunk", F.floor((F.row_number().over(by_size) - 1) / CHUNK_ROWS)), f"{path}/open")
    spans = left.groupBy("family", "chunk").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    later = spans.select("family", F.col("chunk").alias("other"), F.col("low").alias("other_low"))
    cells = spans.join(later, "family").where(
        (F.col("chunk") <= F.col("other")) & (F.col("other_low") * percent <= F.col("high") * 100)
    ).select("family", F.col("chunk").alias("one"), "other", F.explode(F.array_distinct(F.array("chunk", "other"))).alias("chunk"))

    def compare(cell: pa.Table) -> pa.Table:
        ids, chunk = cell["set_id"].to_numpy(), cell["chunk"].to_numpy()
        sets = [np.frombuffer(b.as_buffer(), np.uint64) for b in cell["body"]]
        inner, outer = np.flatnonzero(chunk == chunk.max()), np.flatnonzero(chunk == chunk.min())
        values, owner = np.concatenate([sets[i] for i in inner]), np.repeat(np.arange(len(inner)), [len(sets[i]) for i in inner])
        order = np.argsort(values)
        values, owner, sizes = values[order], owner[order], np.array([len(sets[i]) for i in inner])
        group, found = np.arange(len(ids)), []
        for i in outer:
            low = np.searchsorted(values, sets[i])
            n = np.searchsorted(values, sets[i], "right") - low
            both = np.bincount(owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(inner))
            for k in inner[100 * both >= percent * (sizes + len(sets[i]) - both)]:
                if group[i] != group[k]:
                    found.append((ids[i], ids[k]))
                    group[group == group[k]] = group[i]
        return pa.table({name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate("ab")})

    return left.join(cells, ["family", "chunk"]).join(bodies, "set_id").select(
        "family", "one", "other", "chunk", "set_id", "body").groupBy("family", "one", "other").applyInArrow(compare, "a bigint, b bigint")


def near_groups(docs: DataFrame, path: str, percent: int = 90, words: int = 3, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Group documents by links: shingle sets whose intersection is at least ``percent`` % of their union.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links. Null texts and those without words have no shingles and link with nothing; equal sets always link.
    Sets are compared by 64-bit hashes of their shingles. Copies of a set are compared
    once. Work tables go below ``path``, which all executors must reach.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    @F.arrow_udf("n int, set_id bigint, classes array<struct<high: int, sketch: binary, regions: array<bigint>>>")
    def outline(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        make, seen = Shingles(words), set()
        for column in columns:
            sizes, ids, classes = [], [], []
            for text in column:
                own = make.of(text.as_py())
                name = set_name(own)
                sizes.append(len(own))
                ids.append(name)
                classes.append([dict(zip(("high", "sketch", "regions"), c)) for c in size_classes(own, percent)]
                               if name not in seen else [])
                seen.add(name)
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()),
                                              pa.array(classes, CLASSES)], ["n", "set_id", "classes"])

    sets = _saved(docs.select("doc_id", outline("text").alias("o")).select("doc_id", "o.*"), f"{path}/sets")

    # Regions with the same members are one region, named by a hash of them. A set may be listed more than once.
    in_region = Window.partitionBy("region")
    least, most = F.min("set_id").over(in_region), F.max("set_id").over(in_region)
    classes = sets.select("set_id", F.explode("classes").alias("c"))
    members = classes.select("set_id", "c.high", F.explode("c.regions").alias("region")).select(
        "set_id", "high", F.xxhash64(F.bit_xor(F.xxhash64("set_id")).over(in_region), least, most).alias("members"),
        (least < most).alias("shared")).where("shared").select("set_id", "high", "members").distinct()
    sketches = classes.select("set_id", "c.high", "c.sketch").dropDuplicates(["set_id", "high"])

    def around_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, pivots = None, None
        for batch in batches:
            found = []
            for high, name, set_id, sketch in zip(*(c.to_pylist() for c in batch.columns)):
                if region != (high, name):
                    region, pivots = (high, name), Pivots(differing(high - 1, percent))
                found.extend(pivots.place(set_id, sketch))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["set_id", "pivot"])

    pairs = _saved(members.join(sketches, ["set_id", "high"]).select("high", "members", "set_id", "sketch").repartition(
        "high", "members").sortWithinPartitions("high", "members", "set_id").mapInArrow(
        around_pivots, "set_id bigint, pivot bigint").distinct(), f"{path}/pairs")

    compared = pairs.select("set_id").union(pairs.select("pivot")).distinct()
    samples = sets.join(compared, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    @F.arrow_udf("binary")
    def shingles(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        make = Shingles(words)
        for texts, names in columns:
            sets = (make.of(text.as_py()) for text in texts)
            yield pa.array([own.tobytes() if set_name(own) == name else None for own, name in zip(sets, names.to_pylist())], pa.binary())

    # Where an id repeats with another text, that text has no body here, and the maximum passes over it.
    bodies = _saved(docs.join(samples, "doc_id").select("set_id", shingles("text", "set_id").alias("body")).groupBy("set_id").agg(
        F.max("body").alias("body")), f"{path}/bodies")

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    other = bodies.select(F.col("set_id").alias("pivot"), F.col("body").alias("other"))
    first = _saved(pairs.join(bodies, "set_id").join(other, "pivot").select(
        "set_id", "pivot", linked("body", "other").alias("linked")), f"{path}/pivots")
    links = first.where("linked").select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
    links = links.union(_links_beyond_pivots(first, bodies, percent, f"{path}/cells"))
    roots = components(links, f"{path}/components")

    named = sets.select("doc_id", "n", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("root", "set_id").alias("root"))
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("rows")).where("rows > 1")
    return named.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
