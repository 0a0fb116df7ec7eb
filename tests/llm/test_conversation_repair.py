"""Repairs equal the best of all possible ones, whatever the size of the blocks. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from reelflow.llm import conversation_repair as cr
from reelflow.sources.storage import work_dir

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def best_repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """(cost, edits, lines) by trying every edit at every turn; ``rows`` has (role, text) in order."""
    seen, fixed = set(), []
    for role, text in rows:
        body = text.strip(cr.BLANKS)
        fixed.append((role, text, not body or (role, text) in seen, body[-1:] not in (".", "!", "?")))
        seen.add((role, text))

    @lru_cache(None)
    def best(at: int, before: str, inserts: int):
        want = "assistant" if before == "u" else "user"
        found = [(0, "", ())] if at == len(fixed) and before in ("", "a") else []

        def step(cost, edit, rest, line=None):
            if rest:
                found.append((cost + rest[0], edit + rest[1], ((line,) if line else ()) + rest[2]))

        if inserts:
            step(3, "I", best(at, want[0], inserts - 1), f"{want}:")
        if at < len(fixed):
            role, text, must_go, cut = fixed[at]
            step(4, "D", best(at + 1, before, 2))
            if not must_go:
                if role[:1] == want[0] or (role[:1] == "s" and before == ""):
                    step(3 * cut, "K", best(at + 1, role[0], 2), f"{role}:{text}")
                if role[:1] != want[0]:
                    step(3 + 3 * cut, "R", best(at + 1, want[0], 2), f"{want}:{text}")
        return min(found, default=None)

    return best(0, "", 2)


def made_up(seed: int, n: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv in range(n):
        for i in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, rng.choice([i, i, i, i + 2, None]), role, rng.choice(["Yes.", "No", "", " \n", "So? ", f"Text {i}.", f"Text {i}.", f"Cut {i}", None])))
    return rows


@pytest.mark.parametrize("block_rows", [1, 3, 256])
def test_repairs_are_the_cheapest(spark, block_rows):
    rows = made_up(5, 150)
    got = {r.conv_id: r for r in cr.summarise(cr.repair(spark.createDataFrame(rows, SCHEMA), work_dir(spark, "test-repair"), block_rows)).collect()}
    assert len(got) == 150
    for conv, r in got.items():
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        cost, audit, lines = best_repair([(role, text) for *_, role, text in own])
        assert (r.cost, r.audit) == (cost, audit), own
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        numbers = [t for known, t, *_ in own if known]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        blank = sum(not text.strip(cr.BLANKS) for *_, text in own)
        assert r.blank == blank and r.blank + r.duplicate + r.truncated <= len(own)


def test_known_faults(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "user", "cut off"), (1, 5, "assistant", "Bye."), (None, 1, "assistant", "Hm.")]
    parts = cr.repair(spark.createDataFrame(rows, SCHEMA), work_dir(spark, "test-repair"))
    got = {r.conv_id: r for r in cr.summarise(parts).collect()}
    r = got[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 0, 1, 1, 2, 8, "KKDDK")
    assert [tuple(t) for t in parts.where("conv_id = 1").first().turns] == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Bye.")]
    assert (got[None].cost, got[None].audit) == (3, "IK")


def test_no_turns(spark):
    assert cr.summarise(cr.repair(spark.createDataFrame([], SCHEMA), work_dir(spark, "test-repair"))).collect() == []
