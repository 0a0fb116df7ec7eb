"""Turns and roles of raw chat transcripts, rendered in one canonical form.

Transcripts mark speakers in many ways or not at all. A hidden Markov model reads the
lines: its states are the roles, at the first or a later line of a turn, and it sees the marker and the
shape of each line. The likeliest states of all lines give the turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Words that speak for a role when they start a line before a colon.
MARKERS = {"system": "system|instructions?", "user": "user|human|customer|question|q|me",
           "assistant": "assistant|ai|bot|agent|answer|a"}
MARKER = re.compile(r"\s*[\[<*#]*(?:" + "|".join(f"(?P<{r}>{words})" for r, words in MARKERS.items()) + r")[\]>*]*\s*:\s*", re.I)
N_SEEN = 4 * 2 * 2 * 3

PARSED = pa.struct([("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("rendered", pa.string())])


def observe(line: str, after_blank: bool) -> tuple[int, int]:
    """(what the model sees of a line, length of its marker)."""
    m = MARKER.match(line)
    mark = 1 + ROLES.index(m.lastgroup) if m else 0
    body = line[m.end():] if m else line
    size = 0 if len(body) < 40 else 1 if len(body) < 200 else 2
    return ((mark * 2 + after_blank) * 2 + body.rstrip().endswith("?")) * 3 + size, m.end() if m else 0


@dataclass(frozen=True)
class RoleModel:
    """Log chances of the first state, of the next one and of what a state shows."""

    first: np.ndarray
    step: np.ndarray
    shows: np.ndarray

    def parse(self, transcript: str | None) -> dict:
        """Roles and texts of the turns, with the blank lines inside a turn. Null and blank transcripts have none."""
        lines, seen, gap = [], [], []
        for line in (transcript or "").split("\n"):
            if line.strip():
                what, cut = observe(line, bool(gap))
                seen.append(what)
                lines.append((gap, line[cut:]))
                gap = []
            else:
                gap.append(line)
        roles, turns = [], []
        for state, (gap, line) in zip(self._states(seen), lines):
            if state % 2 == 0 or not roles:
                roles.append(ROLES[state // 2])
                turns.append([line])
            else:
                turns[-1] += [*gap, line]
        texts = ["\n".join(turn) for turn in turns]
        return {"roles": roles, "texts": texts, "rendered": render(roles, texts)}

    def _states(self, seen: list[int]) -> list[int]:
        if not seen:
            return []
        score, back = self.first + self.shows[:, seen[0]], np.zeros((len(seen), len(self.first)), np.int8)
        for t, what in enumerate(seen[1:], 1):
            ways = score[:, None] + self.step
            back[t] = ways.argmax(axis=0)
            score = ways.max(axis=0) + self.shows[:, what]
        path = [int(score.argmax())]
        for t in range(len(seen) - 1, 0, -1):
            path.append(int(back[t, path[-1]]))
        return path[::-1]


def render(roles: list[str], texts: list[str]) -> str:
    """Each turn as its role on a line of its own, its text and an end mark."""
    return "".join(f"<|{role}|>\n{text.strip()}\n<|end|>\n" for role, text in zip(roles, texts))


def labelled_lines(turns: list[dict]) -> list[dict]:
    """What the model learns from a transcript: the state of each line that isn't blank, that of the line before, and its looks.

    A state is twice the role's index, plus one within a turn; it is -1 without a known role. The first line has none before.
    """
    out, before, gap = [], None, False
    for turn in turns:
        state = 2 * ROLES.index(turn["role"]) if turn["role"] in ROLES else -1
        for line in (turn["raw"] or "").split("\n"):
            if line.strip():
                out.append({"state": state, "before": before, "seen": observe(line, gap)[0]})
                before, gap, state = state, False, state + (state % 2 == 0)
            else:
                gap = True
    return out


def fit(turns: Column, transcripts: DataFrame) -> RoleModel:
    """Learn from transcripts with known roles.

    ``turns`` is an array of ``role`` and ``raw``, the text of the turn as it stands in the transcript. Lines without a known role
    are left out. Only the counts of (state, line before) and (state, appearance) leave the executors.
    """

    @F.arrow_udf("array<struct<state: int, before: int, seen: int>>")
    def lines(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("state", pa.int32()), ("before", pa.int32()), ("seen", pa.int32())]))
        for column in columns:
            yield pa.array([labelled_lines(t.as_py() or []) for t in column], kind)

    counts = transcripts.select(F.explode(lines(turns)).alias("l")).select("l.*").where("state >= 0").groupBy(
        "state", "before", "seen").count().collect()
    n = 2 * len(ROLES)
    first, step, shows = np.full(n, 0.1), np.full((n, n), 0.1), np.full((n, N_SEEN), 0.05)
    for r in counts:
        shows[r["state"], r["seen"]] += r["count"]
        if r["before"] is None:
            first[r["state"]] += r["count"]
        elif r["before"] >= 0:
            step[r["before"], r["state"]] += r["count"]
    return RoleModel(np.log(first / first.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
                     np.log(shows / shows.sum(axis=1, keepdims=True)))


def parse_transcript(text: Column, model: RoleModel) -> Column:
    """Struct of ``roles`` and ``texts`` of a transcript's turns, and ``rendered``, its canonical form."""

    @F.arrow_udf("roles array<string>, texts array<string>, rendered string")
    def parse(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([model.parse(t.as_py()) for t in column], PARSED)

    return parse(text)
