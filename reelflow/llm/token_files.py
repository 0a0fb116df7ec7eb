"""Token ids of a corpus in files: 64-bit words that each pack as many ids as fit.

A file row is a frame: whole documents in ascending id order. Its ids are cut
into blocks of ``BLOCK`` ids. Each 64-bit word of a block starts with a 4-bit
selector that says how many ids of which width share the other 60 bits; an id
too wide for any shared word takes an escape word of its own. The frame keeps the
first word of every block, so all blocks are written and read side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.word_encoding import encoded_rows

# (ids in a word, bits of each); the last is the escape for wide ids.
SELECTORS = ((15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
COUNTS = np.array([n for n, _ in SELECTORS], np.int64)
MOST = int(COUNTS.max())
BLOCK = 256
FRAME_IDS = 1 << 18

FRAMES = pa.schema([
    ("shard", pa.int32()), ("frame", pa.int64()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("block_words", pa.binary()), ("words", pa.binary()),
])
FRAMES_DDL = ("shard int, frame bigint, shard_start bigint, n_ids bigint, doc_ids array<bigint>, "
              "doc_tokens array<bigint>, block_words binary, words binary")


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit words, index of each block's first word) of unsigned ids below 2**60."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.zeros((blocks, BLOCK + MOST), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    choice = np.full((blocks, BLOCK), len(SELECTORS) - 1, np.int8)
    at = np.arange(BLOCK, dtype=np.int32)
    for k in range(len(SELECTORS) - 2, -1, -1):
        count, bits = SELECTORS[k]
        wide = np.where(grid[:, :BLOCK] >> np.uint64(bits), at, np.int32(2 * BLOCK))
        next_wide = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1]
        choice[next_wide - at >= count] = k
    rows, cols = np.arange(blocks), np.zeros(blocks, np.int64)
    steps = []  # the n-th word of every block that has one
    while len(rows):
        picked = choice[rows, cols]
        steps.append((rows, cols, picked))
        cols = cols + COUNTS[picked]
        rows, cols = rows[cols < BLOCK], cols[cols < BLOCK]
    per_block = np.zeros(blocks, np.int64)
    for rows, _, _ in steps:
        per_block[rows] += 1
    first = np.cumsum(per_block) - per_block
    words = np.empty(int(per_block.sum()), np.uint64)
    if steps:
        slot = np.concatenate([first[r] + n for n, (r, _, _) in enumerate(steps)])
        row, col, picked = (np.concatenate(x) for x in zip(*steps))
        for k, (count, bits) in enumerate(SELECTORS):
            of = picked == k
            values = grid[row[of, None], col[of, None] + np.arange(count)]
            shifted = values << (np.arange(count) * bits).astype(np.uint64)
            words[slot[of]] = np.bitwise_or.reduce(shifted, axis=1) | np.uint64(k << 60)
    return words, first.astype(np.uint32)


def unpack_ids(words: np.ndarray, first: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack_ids`` was given, as unsigned 32-bit integers."""
    picked = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[picked]) - COUNTS[picked]
    per_block = np.diff(np.append(first.astype(np.int64), len(words)))
    block = np.repeat(np.arange(len(first)), per_block)
    col = before - np.repeat(before[first], per_block) if len(words) else before
    grid = np.zeros((len(first), BLOCK + MOST), np.uint32)
    for k, (count, bits) in enumerate(SELECTORS):
        of = picked == k
        values = (words[of, None] >> (np.arange(count) * bits).astype(np.uint64)) & np.uint64((1 << bits) - 1)
        grid[block[of, None], col[of, None] + np.arange(count)] = values
    return grid[:, :BLOCK].reshape(-1)[:n_ids]


def _frames(rows: Iterable[tuple[int, bytes]], end: bytes) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    frame, start, size, docs, sizes, parts = 0, 0, 0, [], [], []

    def flush() -> pa.RecordBatch:
        words, first = pack_ids(np.frombuffer(b"".join(parts), "<u4"))
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
            (shard, frame, start, size, docs, sizes, first.astype("<u4").tobytes(), words.astype("<u8").tobytes()),
            FRAMES)], schema=FRAMES)

    for doc_id, ids in rows:
        n = len(ids) // 4 + 1
        if docs and size + n > FRAME_IDS:
            yield flush()
            frame, start, size, docs, sizes, parts = frame + 1, start + size, 0, [], [], []
        docs.append(doc_id)
        sizes.append(n)
        parts += (ids, end)
        size += n
    if docs:
        yield flush()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the ids to ``path`` in ascending id order.

    Spark commits each file only once its task has ended, so lost executors leave no
    partial file. Null and empty texts hold just the end id; rows that repeat an id
    stay, side by side.
    """
    end = np.uint32(end_id).astype("<u4").tobytes()
    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(lambda batches: _frames(encoded_rows(batches, tokenizer), end), FRAMES_DDL) \
        .write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and its ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    frames = spark.read.schema(FRAMES_DDL).parquet(path)
    shards = frames.groupBy("shard").agg(F.sum("n_ids").alias("n")).selectExpr(
        "shard", "sum(n) OVER (ORDER BY shard) - n AS before")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                ids = unpack_ids(np.frombuffer(f["words"], "<u8"), np.frombuffer(f["block_words"], "<u4"), f["n_ids"])
                ends = np.cumsum(f["doc_tokens"])
                starts = ends - f["doc_tokens"]
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(f["doc_ids"], pa.int64()),
                    "start": pa.array(starts + f["shard_start"] + f["before"], pa.int64()),
                    "ids": pa.array([raw[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary()),
                })

    # One row per written file: a few bytes for each, however large the corpus.
    return frames.join(F.broadcast(shards), "shard").select(*frames.columns, "before").mapInArrow(
        documents, "doc_id bigint, start bigint, ids binary")
