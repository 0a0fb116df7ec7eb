"""Packing of tokenised documents into training windows of several lengths."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelflow.llm.word_encoding import encoded_rows

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("window", pa.int32()), ("step_id", pa.int64()),
])
PIECES_DDL = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
              "offset bigint, window int, step_id bigint")

POOL = 512
STEP_WINDOWS = 16


def windows(docs: Iterable[tuple[int, bytes]], longest: int, tiers: int) -> Iterator[tuple[int, list[tuple]]]:
    """(window length, pieces) with every window exactly full.

    A piece is (length, doc_id, start, ids, tokens of the document). Documents are cut into
    full windows of ``longest``; the rest waits in a bounded pool for the shortest
    tier (``longest`` halved up to ``tiers - 1`` times) that holds it. Its gap is filled by the
    longest waiting pieces that fit and at last by cutting one. What is left
    when the input ends takes windows of ever smaller powers of two.
    """
    pool: list[tuple] = []  # ascending by length

    def part(piece: tuple, at: int, size: int) -> tuple:
        _, doc_id, start, ids, tokens = piece
        return size, doc_id, start + at, ids[4 * at:4 * (at + size)], tokens

    def close(spare: int) -> Iterator[tuple[int, list[tuple]]]:
        while len(pool) > spare:
            filled = [pool.pop()]
            window = longest
            while window >> 1 >= filled[0][0] and window > longest >> (tiers - 1):
                window >>= 1
            gap = window - filled[0][0]
            while gap and pool:
                i = bisect_right(pool, gap, key=lambda p: p[0])
                piece = pool.pop(max(0, i - 1))
                if piece[0] > gap:
                    insort(pool, part(piece, gap, piece[0] - gap), key=lambda p: p[0])
                    piece = part(piece, 0, gap)
                filled.append(piece)
                gap -= piece[0]
            if not gap:
                yield window, filled
                continue
            left = window - gap
            while left:  # the last pieces of the input
                size = 1 << (left.bit_length() - 1)
                take, need = [], size
                while need:
                    piece = filled.pop(0)
                    if piece[0] > need:
                        filled.insert(0, part(piece, need, piece[0] - need))
                        piece = part(piece, 0, need)
                    take.append(piece)
                    need -= piece[0]
                yield size, take
                left -= size

    for doc_id, ids in docs:
        tokens = len(ids) // 4
        whole = (tokens, doc_id, 0, ids, tokens)
        full = tokens - tokens % longest
        for at in range(0, full, longest):
            yield longest, [part(whole, at, longest)]
        if tokens > full:
            insort(pool, part(whole, full, tokens - full), key=lambda p: p[0])
        if len(pool) > POOL:
            yield from close(POOL // 2)
    yield from close(0)


def _pieces(rows: Iterable[tuple[int, bytes]], longest: int, tiers: int, end: bytes) -> Iterator[pa.RecordBatch]:
    base = TaskContext.get().partitionId() << 40
    steps: dict[int, list[int]] = {}  # window length: [step, windows it still takes]
    opened, out = 0, []
    for n, (window, pieces) in enumerate(windows(((d, ids + end) for d, ids in rows), longest, tiers)):
        step = steps.setdefault(window, [0, 0])
        if not step[1]:
            step[:] = opened, STEP_WINDOWS * longest // window
            opened += 1
        step[1] -= 1
        offset = 0
        for length, doc_id, start, ids, tokens in pieces:
            out.append((doc_id, start, length, ids, tokens, base + n, offset, window, base + step[0]))
            offset += length
        if len(out) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECES)], schema=PIECES)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECES)], schema=PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096, tiers: int = 4,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every token of every text into windows of ``longest`` tokens or that halved up to three times.

    One row per piece, with its ids (little-endian unsigned 32-bit). Windows are
    built within the input's own partitions, without a shuffle, and need no padding: only
    the last few of a partition are shorter than the tiers. ``step_id`` groups
    windows of one length so that every full group holds the same number of tokens.

    Null and empty texts hold just the end id; repeated rows are packed each. ``docs``
    should be a table as read from storage, so that a repeated task sees the same rows in the same order.
    """
    if longest & (longest - 1) or longest >> (tiers - 1) < 1:
        raise ValueError("the longest window must be a power of two that can be halved tiers - 1 times")
    end = np.uint32(end_id).astype("<u4").tobytes()
    return docs.select(id_column, text_column).mapInArrow(
        lambda batches: _pieces(encoded_rows(batches, tokenizer), longest, tiers, end), PIECES_DDL)
