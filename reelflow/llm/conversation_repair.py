"""Repairs the order of turns in conversations at the least cost, and says what was done to each turn.

A sound conversation may open with a system turn; after it, user and assistant take turns, and the assistant ends it.
Turns are kept, given another role or deleted, and empty ones inserted. What can be done is a lattice of the turns
and of the role before; its cheapest path is found by an auction, whose prices then show all cheapest paths.

Conversations are cut into blocks of turns, so that one of any length is shared among tasks. Each block is solved for
every role before and after it, and an auction over the blocks joins them: the result is that of the whole.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# States: nothing yet, then after a system, a user and an assistant turn.
STATES = range(4)
AFTER = {"s": 1, "u": 2, "a": 3}
NEXT_ROLE = ("user", "user", "assistant", "user")
SOUND_PAIRS = ("su", "ua", "au")
BLANKS = " \t\n\x0b\x0c\r"
# A block of turns is closed at this size of its texts.
BLOCK_BYTES = 4 << 20

TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
TURN_DDL = "struct<role: string, text: string>"
FAULTS = ("blank", "duplicate", "truncated", "illegal")


def settle(origin: Hashable, arcs: Callable, price: defaultdict, exact: set) -> None:
    """Auction for the distance from ``origin`` to the goal, kept in ``price``.

    Prices start at zero. A path grows from the origin along the arc with the least cost plus price. If its end is priced below that,
    the price rises and the path steps back. Once it meets a node whose price is exact, so are all of its own.
    """
    path = [origin]
    while path[-1] not in exact:
        node = path[-1]
        level, to = min(((cost + price[to], to) for cost, _, to in arcs(node)), default=(inf, None))
        if price[node] < level:
            price[node] = level
            if level == inf:
                exact.add(node)
            if len(path) > 1:
                path.pop()
        else:
            path.append(to)
    exact.update(path)


def trace(node: Hashable, goal: Hashable, arcs: Callable, price: dict) -> list[tuple]:
    """(label, node) of each step on the cheapest path whose labels come first in order: only tight arcs lie on such paths."""
    steps = []
    while node != goal:
        label, node = min((label, to) for cost, label, to in arcs(node) if cost + price[to] == price[node])
        steps.append((label, node))
    return steps


@lru_cache(256)
def edits(code: str, state: int) -> tuple:
    """(cost, edit, turns used, next state) of all that can be done before or with a turn.

    ``code`` is its role's initial and ``x`` if it must go, ``t`` if it is truncated, else ``-``.
    """
    role = NEXT_ROLE[state]
    out = [(INSERT_COST, INSERT, 0, AFTER[role[0]]), (DELETE_COST, DELETE, 1, state)]
    if code[1] != "x":
        extra = TRUNCATED_COST if code[1] == "t" else 0
        if code[0] == role[0] or (code[0] == "s" and state == 0):
            out.append((extra, KEEP, 1, AFTER[code[0]]))
        if code[0] != role[0]:
            out.append((extra + REROLE_COST, REROLE, 1, AFTER[role[0]]))
    return tuple(out)


@lru_cache(1 << 14)
def ways_through(codes: str) -> dict[tuple[int, int], tuple[int, str]]:
    """(cost, edits) of the best way from each state before a block of turns to each one after its last turn."""
    n, ways = len(codes) // 2, {}
    for end in STATES:
        def arcs(node):
            at, state = node
            # From a user or assistant turn no way leads back to the opening states.
            return [(cost, edit, (at + used, to)) for cost, edit, used, to in edits(codes[2 * at:2 * at + 2], state) if end > 1 or to <= end]

        price = defaultdict(int, {(n, state): 0 if state == end else inf for state in STATES})
        exact = set(price)
        for at in range(n - 1, -1, -1):
            for state in STATES:
                settle((at, state), arcs, price, exact)
        for start in STATES:
            if price[0, start] < inf:
                ways[start, end] = price[0, start], "".join(edit for edit, _ in trace((0, start), (n, end), arcs, price))
    return ways


def toll(codes: str) -> list[int]:
    """For each state before and after a block: four times the cost, plus the rank of the edits in order; -1 if there is no way."""
    ways = ways_through(codes)
    ranked = {start: sorted(edits for (s, _), (_, edits) in ways.items() if s == start) for start in STATES}
    return [4 * ways[s, e][0] + ranked[s].index(ways[s, e][1]) if (s, e) in ways else -1 for s in STATES for e in STATES]


def join_blocks(tolls: list[list[int]]) -> tuple[int, list[tuple[int, int]], int]:
    """(cost, states before and after each block, turns inserted at the end) of the best way through all blocks."""
    n = len(tolls)

    def arcs(node):
        at, state = node
        if at == n:  # what is missing after the last turn
            missing = (0, 2, 1, 0)[state]
            return [(missing * INSERT_COST, missing, (n + 1, 0))]
        return [(toll // 4, toll % 4, (at + 1, e)) for e in STATES if (toll := tolls[at][4 * state + e]) >= 0]

    goal = (n + 1, 0)
    price, exact = defaultdict(int), {goal}
    for at in range(n, -1, -1):
        for state in STATES:
            settle((at, state), arcs, price, exact)
    steps = trace((0, 0), goal, arcs, price)
    states = [0, *(state for _, (_, state) in steps)]
    return price[0, 0], list(zip(states, states[1:]))[:n], steps[-1][0]


def apply_edits(turns: list[dict], audit: str, state: int) -> list[dict]:
    """The repaired turns."""
    out, rest = [], iter(turns)
    for edit in audit:
        turn = {"text": ""} if edit == INSERT else next(rest)
        if edit != DELETE:
            out.append({"role": turn["role"] if edit == KEEP else NEXT_ROLE[state], "text": turn["text"]})
            state = AFTER[out[-1]["role"][0]]
    return out


def _blocks(turns: DataFrame, block_rows: int) -> DataFrame:
    """Turns in order, cut into blocks that are numbered along the conversations. ``lo``, ``hi`` and ``n`` are of the turn numbers."""
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size = TaskContext.get().partitionId() << 33, [], 0

        def close() -> dict:
            numbers = sorted({r["turn"] for r in rows} - {None})
            return {"conv_id": rows[0]["conv_id"], "block": number, "codes": "".join(r["code"] for r in rows), "keys": [r["key"] for r in rows],
                    "turns": [{"role": r["role"], "text": r["text"]} for r in rows],
                    "lo": numbers[0] if numbers else None, "hi": numbers[-1] if numbers else None, "n": len(numbers)}

        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("block", pa.int64()), ("codes", pa.string()), ("keys", pa.list_(pa.binary())),
                                ("turns", pa.list_(TURN)), ("lo", pa.int64()), ("hi", pa.int64()), ("n", pa.int64())])
            done = []
            for row in batch.to_pylist():
                if rows and (row["conv_id"] != rows[0]["conv_id"] or len(rows) == block_rows or size >= BLOCK_BYTES):
                    done.append(close())
                    number, rows, size = number + 1, [], 0
                rows.append(row)
                size += len(row["text"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if rows:
            yield pa.RecordBatch.from_pylist([close()], schema)

    order = ["conv_id", "turn", "role", "text"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, f"conv_id {id_type}, block bigint, codes string, keys array<binary>, turns array<{TURN_DDL}>, lo bigint, hi bigint, n bigint")


def repair(turns: DataFrame, path: str, block_rows: int = 256) -> DataFrame:
    """The repaired conversations, in parts of up to ``block_rows`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter. Turns are taken by number (nulls first), then role
    and text; null roles and texts count as empty. The first fault of a turn counts: blank; duplicate of role and text
    of an earlier one; truncated, without an end mark. The first two must go.

    Returns ``conv_id``, ``block`` (parts in order), ``audit`` (one letter for each edit), ``turns`` (role and text), and
    ``report`` with the numbers of the whole conversation: gaps in the turn numbers, faults, pairs of neighbours whose roles
    don't follow each other, and the cost. Blocks are written below ``path``.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "b").when(end.isin(".", "!", "?"), "-").otherwise("t")
    initial = F.when(F.left(role, F.lit(1)).isin(*AFTER), F.left(role, F.lit(1))).otherwise("?")
    _blocks(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.concat(initial, fault).alias("code"),
                         F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("key")), block_rows).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    first = blocks.select("conv_id", "block", F.posexplode("keys").alias("at", "key")).groupBy("conv_id", "key").agg(
        F.min(F.struct("block", "at")).alias("first")).groupBy(F.col("first.block").alias("block")).agg(F.collect_list("first.at").alias("first"))

    @F.arrow_udf("struct<codes: string, blank: int, duplicate: int, truncated: int, illegal: int, toll: array<int>>")
    def weigh(codes: pa.Array, first: pa.Array) -> pa.Array:
        out = []
        for text, seen in zip(codes.to_pylist(), first.to_pylist()):
            initials, faults, seen = text[::2], text[1::2], set(seen or ())
            known = "".join("b" if f == "b" else f if i in seen else "d" for i, f in enumerate(faults))
            final = "".join(a + ("x" if f in "bd" else f) for a, f in zip(initials, known))
            out.append({"codes": final, "blank": known.count("b"), "duplicate": known.count("d"), "truncated": known.count("t"),
                        "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])), "toll": toll(final)})
        return pa.array(out, pa.struct([("codes", pa.string()), *((c, pa.int32()) for c in FAULTS), ("toll", pa.list_(pa.int32()))]))

    blocks.select("conv_id", "block", "codes", "lo", "hi", "n").join(first, "block", "left").select(
        "conv_id", "block", "lo", "hi", "n", weigh("codes", "first").alias("w")).select("conv_id", "block", "lo", "hi", "n", "w.*").write.parquet(f"{path}/weighed")
    weighed = spark.read.parquet(f"{path}/weighed")

    report = [(c, pa.int64()) for c in ("gaps", *FAULTS, "cost")]
    step = [("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.int32())]

    @F.arrow_udf("struct<report: struct<gaps: bigint, blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint>, "
                 "steps: array<struct<block: bigint, start: int, end: int, added: int>>>")
    def plan(conversations: pa.Array) -> pa.Array:
        out = []
        for parts in conversations.to_pylist():
            cost, states, added = join_blocks([p["toll"] for p in parts])
            numbered = [p for p in parts if p["n"]]
            known = sum(p["n"] for p in numbered) - sum(a["hi"] == b["lo"] for a, b in zip(numbered, numbered[1:]))
            total = {c: sum(p[c] for p in parts) for c in FAULTS}
            total["illegal"] += sum(a["ends"][1] + b["ends"][0] not in SOUND_PAIRS for a, b in zip(parts, parts[1:]))
            total |= {"cost": cost, "gaps": numbered[-1]["hi"] - numbered[0]["lo"] + 1 - known if numbered else 0}
            out.append({"report": total, "steps": [{"block": p["block"], "start": s, "end": e, "added": added if p is parts[-1] else 0}
                                                   for p, (s, e) in zip(parts, states)]})
        return pa.array(out, pa.struct([("report", pa.struct(report)), ("steps", pa.list_(pa.struct(step)))]))

    ends = F.concat(F.left("codes", F.lit(1)), F.substr("codes", F.length("codes") - 1, F.lit(1)))
    parts = F.sort_array(F.collect_list(F.struct("block", "lo", "hi", "n", *FAULTS, "toll", ends.alias("ends"))))
    planned = weighed.groupBy("conv_id").agg(parts.alias("parts")).select(plan("parts").alias("p")).select(
        "p.report", F.explode("p.steps").alias("s")).select("report", "s.*")

    @F.arrow_udf(f"struct<audit: string, turns: array<{TURN_DDL}>>")
    def mend(turns: pa.Array, codes: pa.Array, start: pa.Array, end: pa.Array, added: pa.Array) -> pa.Array:
        out = []
        for rows, text, s, e, n in zip(turns, codes.to_pylist(), start.to_pylist(), end.to_pylist(), added.to_pylist()):
            audit = ways_through(text)[s, e][1] + INSERT * n
            out.append({"audit": audit, "turns": apply_edits(rows.as_py(), audit, s)})
        return pa.array(out, pa.struct([("audit", pa.string()), ("turns", pa.list_(TURN))]))

    known = weighed.select("block", "codes").join(planned, "block")
    return blocks.select("conv_id", "block", "turns").join(known, "block").select(
        "conv_id", "block", "report", mend("turns", "codes", "start", "end", "added").alias("m")).select("conv_id", "block", "m.*", "report")


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: its report, the whole audit, and the SHA-256 of its lines ``role:text``."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    numbers = ["gaps", *FAULTS, "cost"]
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, audit, digest, schema = None, [], None, None

        def close() -> dict:
            return {"conv_id": last["conv_id"], **{c: last[c] for c in numbers}, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *((c, pa.int64()) for c in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            for row in batch.to_pylist():
                if last is None or row["conv_id"] != last["conv_id"]:
                    if last:
                        done.append(close())
                    audit, digest, begun = [], hashlib.sha256(), False
                if row["filled"]:
                    digest.update((("\n" if begun else "") + row["lines"]).encode())
                    begun = True
                audit.append(row["audit"])
                last = {c: row[c] for c in ("conv_id", *numbers)}
            yield pa.RecordBatch.from_pylist(done, schema)
        if last:
            yield pa.RecordBatch.from_pylist([close()], schema)

    return repaired.select("conv_id", "block", "report.*", "audit", lines.alias("lines"), (F.size("turns") > 0).alias("filled")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        add_up, f"conv_id {id_type}, {', '.join(c + ' bigint' for c in numbers)}, audit string, repaired_sha256 string")
