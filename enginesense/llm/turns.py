"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation may open with a system turn, then alternates between user
and assistant, and ends with the assistant; an empty one is sound, too. Each
conversation is edited into a sound one at the least cost. Its turns are
aligned with that alternation, written out to every length the edits can reach
(Wagner and Fischer, 1974). A quick repair gives a first bound on the cost, and
only lengths and places within that bound are looked at (Ukkonen, 1985).

An edit is one letter of the audit: Keep costs 0, Rerole 1, Delete 2 and Insert
5; a turn that was cut off costs 5 more unless it is deleted. Blank and repeated
turns have to go. Of equally cheap audits, the first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")
NEVER = 1 << 40
ROLES = {"u": "user", "a": "assistant"}


def _quick_cost(turns: str) -> int:
    """Cost of one sound repair: flawed turns go, the others get the next role."""
    cost, due = 0, "u"
    for t in turns:
        if t not in "usao":
            cost += DELETE
        else:
            cost += REROLE * (t != due)
            due = "a" if due == "u" else "u"
    return min(cost + INSERT * (due == "a"), DELETE * len(turns))


class _Costs:
    """Cheapest costs of aligning the last turns with the last roles of the alternation.

    Row ``i`` has, for each number of roles still to come, the cost of all turns
    from ``i`` on. Only numbers within the band are kept: more would need too
    many insertions, fewer too many deletions. Every so many rows one is kept,
    and those between are made again when asked for.
    """

    def __init__(self, turns: str):
        self.turns, self.n = turns, len(turns)
        most = _quick_cost(turns)
        self.below, above = most // DELETE, most // INSERT
        self.slack = INSERT * np.arange(self.below + above + 1)
        self.step = isqrt(self.n) + 1
        self.kept = {self.n: self._settle(self.n, np.where(self.roles_left(self.n) == 0, 0, NEVER))}
        self.block: dict[int, np.ndarray] = {}
        # Cheapest cost if a system turn opens the result, by its place.
        self.opening: dict[int, int] = {}
        row = self.kept[self.n]
        for i in range(self.n - 1, -1, -1):
            if turns[i] in "sS":
                left = self.roles_left(i + 1)
                rest = row[(left >= 2) & (left % 2 == 0)].min(initial=NEVER)
                self.opening[i] = DELETE * i + CUT_OFF * (turns[i] == "S") + int(rest)
            row = self._before(i, row)
            if i % self.step == 0:
                self.kept[i] = row

    def roles_left(self, i: int) -> np.ndarray:
        return self.n - i - self.below + np.arange(len(self.slack))

    def _settle(self, i: int, row: np.ndarray) -> np.ndarray:
        """Let roles be inserted ahead of turn ``i``."""
        row = np.minimum.accumulate(row - self.slack) + self.slack
        return np.where((self.roles_left(i) < 0) | (row > NEVER // 2), NEVER, row)

    def take(self, i: int, left: np.ndarray) -> np.ndarray:
        """Cost of giving turn ``i`` the next role, with ``left`` roles still to come."""
        turn = self.turns[i]
        if turn == "x":
            return np.full(len(left), NEVER)
        same = (left % 2 == 0) if turn in "uU" else (left % 2 == 1) if turn in "aA" else np.zeros(len(left), bool)
        return np.where(left > 0, np.where(same, 0, REROLE) + CUT_OFF * turn.isupper(), NEVER)

    def _before(self, i: int, after: np.ndarray) -> np.ndarray:
        deleted = np.append(after[1:], NEVER) + DELETE
        return self._settle(i, np.minimum(deleted, after + self.take(i, self.roles_left(i))))

    def at(self, i: int, left: np.ndarray) -> np.ndarray:
        """Costs from turn ``i`` on, for these numbers of roles still to come."""
        if i not in self.block:
            end = min((i // self.step + 1) * self.step, self.n)
            rows = {end: self.kept[end]}
            for k in range(end - 1, i // self.step * self.step - 1, -1):
                rows[k] = self._before(k, rows[k + 1])
            self.block = rows if i < self.n else self.kept
        place = left - (self.n - i - self.below)
        inside = (place >= 0) & (place < len(self.slack))
        return np.where(inside, self.block[i][np.where(inside, place, 0)], NEVER)


def repair(turns: str) -> tuple[int, str, str]:
    """Cost, audit and new roles of the cheapest repair.

    ``turns`` has a letter per turn: s, u, a or o for system, user, assistant
    or another role, in upper case if the turn was cut off, and x if it has to
    go. The third result has, for each letter of the audit, the initial of the
    role that the result gets there, or ``-`` for a deleted turn.
    """
    costs = _Costs(turns)
    left = costs.roles_left(0)
    left = left[(left >= 0) & (left % 2 == 0)]
    first = costs.at(0, left)
    cost = int(min([first.min(initial=NEVER), *costs.opening.values()]))
    # All lengths that cost the same are followed side by side, as long as
    # their audits agree; the least letter decides which go on.
    left = left[first == cost]
    openings = {i for i, c in costs.opening.items() if c == cost}
    audit, roles, rest, i = [], [], cost, 0
    while i < costs.n or rest:
        done = i == costs.n
        going = np.empty(0, int) if done else left[costs.at(i + 1, left) + DELETE == rest]
        if len(going) or any(k > i for k in openings):
            audit.append("D")
            roles.append("-")
            left, rest, i = going, rest - DELETE, i + 1
            continue
        going = left[(left > 0) & (costs.at(i, left - 1) + INSERT == rest)]
        if len(going):
            audit.append("I")
            roles.append("a" if going[0] % 2 else "u")
            left, rest, openings = going - 1, rest - INSERT, set()
            continue
        if i in openings:
            rest -= CUT_OFF * (turns[i] == "S")
            even = costs.roles_left(i + 1)
            even = even[(even >= 2) & (even % 2 == 0)]
            audit.append("K")
            roles.append("s")
            left = even[costs.at(i + 1, even) == rest]
        else:
            price = costs.take(i, left)
            fits = costs.at(i + 1, left - 1) + price == rest
            least = price[fits].min()
            left = left[fits & (price == least)]
            audit.append("R" if least % CUT_OFF else "K")
            roles.append("a" if left[0] % 2 else "u")
            left, rest = left - 1, rest - int(least)
        openings, i = set(), i + 1
    return cost, "".join(audit), "".join(roles)


_known_repair = lru_cache(maxsize=50_000)(repair)


def _faults(roles: list[str], texts: list[str]) -> str:
    """The letter of each turn, as ``repair`` takes them, but b for blank and d for repeated ones."""
    seen, letters = set(), []
    for role, text in zip(roles, texts):
        inked = text.rstrip(SPACES)
        if not inked:
            letters.append("b")
        elif (role, text) in seen:
            letters.append("d")
        else:
            letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
            letters.append(letter if inked.endswith(ENDS) else letter.upper())
        seen.add((role, text))
    return "".join(letters)


_FLAWED = str.maketrans("bd", "xx")
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("rows")
        flat = rows.flatten()
        role, text = (flat.field(c).fill_null(" ") for c in ("role", "text"))
        every_role, every_text = role.to_pylist(), text.to_pylist()
        ends = np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        counts, audits, sizes, new_roles, source = [], [], [], [], []
        start = 0
        for end in ends:
            roles = every_role[start:end]
            letters = _faults(roles, every_text[start:end])
            solve = _known_repair if len(letters) <= 32 else repair
            cost, audit, targets = solve(letters.translate(_FLAWED))
            pairs = zip(roles, roles[1:])
            illegal = sum((a[:1], b[:1]) not in (("s", "u"), ("u", "a"), ("a", "u")) for a, b in pairs)
            counts.append((letters.count("b"), letters.count("d"), sum(map(str.isupper, letters)), illegal, cost))
            audits.append(audit)
            at, before = start, len(source)
            for edit, target in zip(audit, targets):
                if edit != "D":
                    new_roles.append(every_role[at] if edit == "K" else ROLES[target])
                    source.append(None if edit == "I" else at)
                at += edit != "I"
            sizes.append(len(source) - before)
            start = end
        turns = pa.StructArray.from_arrays(
            [pa.array(new_roles, pa.string()), text.take(pa.array(source, pa.int64())).fill_null("")], ["role", "text"])
        edges = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        numbers = np.array(counts, np.int64).reshape(-1, len(_COUNTS) - 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("gaps"), *(pa.array(c) for c in numbers.T),
             pa.array(audits, pa.string()), pa.ListArray.from_arrays(edges, turns)],
            ["id", *_COUNTS, "audit", "turns"])


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Edit each conversation into a sound one; one row per conversation.

    Returns the id, the number of missing turns (``gaps``), of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours, each
    turn counting for its first fault only, the ``cost`` and ``audit`` of the
    edits, and the repaired ``turns`` (role and text).

    Turns come in the order of their numbers, those without one first; equal
    numbers are ordered by role and text. NULL roles and texts count as a
    single space, so such texts are blank. Rows without an id are a
    conversation of their own. Other columns are ignored. One conversation has
    to fit a task's memory; texts may be of any length. Short ones that look
    alike are solved once.
    """
    numbers = F.array_distinct(F.array_compact("rows.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    return (rows.groupBy(F.col(id_col).alias("id"))
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))))
                 .alias("rows"))
            .select("id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), "rows")
            .mapInArrow(_repaired, f"id {dict(rows.dtypes)[id_col]}, {', '.join(f'{c} long' for c in _COUNTS)}, "
                                   "audit string, turns array<struct<role string, text string>>")
            .withColumnRenamed("id", id_col))
