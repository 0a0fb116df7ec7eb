"""Exact search for the vectors with the largest inner products, by KD-trees over shards."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
LEAF_ROWS = 64


class Tree:
    """A KD-tree over integer vectors: median splits along the widest side, each node with its tight box."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order, nodes, low, high = np.arange(len(ids)), [], [], []

        def grow(a: int, b: int) -> int:
            own = rows[order[a:b]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            at = len(nodes)
            nodes.append((a, b, -1, -1))
            if b - a > LEAF_ROWS:
                side = int(np.argmax(high[at] - low[at]))
                half = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(own[:, side], half)]
                nodes[at] = (a, b, grow(a, a + half), grow(a + half, b))
            return at

        grow(0, len(ids))
        self.ids, self.rows = ids[order], rows[order].astype(float)
        self.nodes, self.low, self.high = nodes, np.array(low, float), np.array(high, float)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple]:
        """(query, id, score) of the ``k`` best per query; what scores below the query's floor may be left out.

        No vector in a box scores above the sum of each component's better end. Boxes are visited by this
        bound, best first, until it falls below the ``k``-th score so far.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for own, query, bound, floor in zip(query_ids.tolist(), queries, bounds, floors.tolist()):
            best: list[tuple[float, int]] = []  # (score, -id): the worst is first
            ahead = [(-bound[0], 0)]
            while ahead and -ahead[0][0] >= floor:
                a, b, left, right = self.nodes[heapq.heappop(ahead)[1]]
                if left >= 0:
                    heapq.heappush(ahead, (-bound[left], left))
                    heapq.heappush(ahead, (-bound[right], right))
                    continue
                scores = self.rows[a:b] @ query
                for i in np.flatnonzero(scores >= floor):
                    entry = (scores[i], -int(self.ids[a + i]))
                    if -entry[1] == own:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
                if len(best) == k:
                    floor = max(floor, best[0][0])
            yield from ((own, -i, int(score)) for score, i in best)


def _blocks(vectors: DataFrame, size: int, tree: bool) -> DataFrame:
    """Rows (dims, block, data): up to ``size`` vectors each, as a tree or as plain arrays."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, waiting = TaskContext.get().partitionId() << 32, 0, {}

        def block(dims: int) -> pa.RecordBatch:
            nonlocal made
            held = waiting.pop(dims)
            ids, rows = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
            made += 1
            return pa.RecordBatch.from_pydict({
                "dims": pa.array([dims], pa.int32()), "block": pa.array([part + made], pa.int64()),
                "data": pa.array([pickle.dumps(Tree(ids, rows) if tree else (ids, rows))], pa.binary())})

        for batch in batches:
            ids, vector = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            sizes = np.diff(vector.offsets.to_numpy())
            flat, starts = vector.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
            for dims in np.unique(sizes[sizes > 0]).tolist():
                at = np.flatnonzero(sizes == dims)
                for cut in range(0, len(at), size):
                    own = at[cut:cut + size]
                    waiting.setdefault(dims, []).append((ids[own], flat[starts[own, None] + np.arange(dims)]))
                    if sum(len(h[0]) for h in waiting[dims]) >= size:
                        yield block(dims)
        for dims in list(waiting):
            yield block(dims)

    return vectors.mapInArrow(build, "dims int, block bigint, data binary")


def largest_products(vectors: DataFrame, is_query: Column, k: int, path: str, scale: int = 256,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest integer inner product for every query row, ties to the smaller id.

    Components x become floor(``scale`` * x). Null or empty vectors and those with a null or non-finite
    component take no part, and only vectors of one length are compared. Rows with the query's own id are no
    candidates; an id that occurs more than once may be found once for each row. Scores are exact as long as the products of
    two vectors' components, signs aside, add up to less than 2**53.

    The trees are written below ``path``, which all executors must reach. Each block of queries is first searched in
    one shard; the k-th score found there lets the search of all others skip most boxes.

    Returns query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    x = F.col(vector_column)
    valid = vectors.select(F.col(id_column).alias("id"), F.transform(
        x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("long")).alias("v"), is_query.alias("q")).where(
        F.col("id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))
    _blocks(valid.select("id", "v"), SHARD_ROWS, True).write.parquet(f"{path}/trees")
    _blocks(valid.where("q").select("id", "v").hint("rebalance"), QUERY_ROWS, False).write.parquet(f"{path}/queries")
    trees, queries = (spark.read.parquet(f"{path}/{name}") for name in ("trees", "queries"))
    shards = trees.groupBy("dims").agg(F.sort_array(F.collect_list("block")).alias("shards"))  # a number per 16k rows

    def search(pairs: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in batch.to_pylist():
                    ids, rows = pickle.loads(r["queries"])
                    floors = np.full(len(ids), -np.inf)
                    for known in r["floors"] or ():
                        floors[ids == known["query"]] = known["score"]
                    found = list(pickle.loads(r["data"]).search(ids, rows.astype(float), floors, k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in (list(zip(*found)) or [(), (), ()])] +
                        [pa.array([r["query_block"]] * len(found), pa.int64())], ["query_id", "vec_id", "score", "query_block"])

        return pairs.join(trees, ["dims", "block"]).select("query_block", "queries", "floors", "data").mapInArrow(
            run, "query_id bigint, vec_id bigint, score bigint, query_block bigint")

    blocks = queries.select("dims", F.col("block").alias("query_block"), F.col("data").alias("queries")).join(shards, "dims")
    home = F.get("shards", F.pmod(F.xxhash64("query_block"), F.size("shards")).cast("int"))
    none = F.lit(None).cast("array<struct<query: bigint, score: bigint>>")
    search(blocks.select("dims", "query_block", "queries", home.alias("block"), none.alias("floors"))).write.parquet(f"{path}/first")
    first = spark.read.parquet(f"{path}/first")
    floors = first.groupBy("query_block", "query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(
        F.col("n") == k).groupBy("query_block").agg(F.collect_list(F.struct(F.col("query_id").alias("query"), "score")).alias("floors"))
    rest = blocks.join(floors, "query_block", "left").select(
        "dims", "query_block", "queries", F.explode(F.array_except("shards", F.array(home))).alias("block"), "floors")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.unionByName(search(rest)).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
