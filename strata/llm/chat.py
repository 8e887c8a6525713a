"""Chat formatting with minimum-cost role repair.

Training wants conversations of the form: an optional system turn, then user
and assistant in turn, ending with the assistant. Real logs break this. An
automaton describes the legal sequences, and dynamic programming finds the
cheapest repair: keep a turn, merge it into the one before, give it another
role, or put an empty turn where one is missing.

The cost of a stretch of turns is a small matrix, from the role before it to
the role at its end, and such matrices combine. So a very long conversation is
cut into segments: their matrices fix the roles at the cuts, and every segment
is then repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Roles, and the state before the first turn.
STATES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)

# The role that may follow each state, next to a system turn at the start.
_NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

# Turns repaired together.
SEGMENT_TURNS = 1024

_FAR = 1 << 40


@dataclass(frozen=True)
class RepairCosts:
    merge: int = 1
    insert: int = 3
    relabel: int = 4
    # For turns whose role is null or unknown; they must get one.
    name: int = 1


def _gaps(state: int, role: int) -> tuple[int, ...] | None:
    """The empty turns missing between a state and a next turn, if fewer than
    three help."""
    paths = [((), state)]
    for _ in range(3):
        for missing, at in paths:
            if role in _NEXT[at]:
                return missing
        paths = [((*missing, r), r) for missing, at in paths for r in _NEXT[at] if r != SYSTEM]
    return None


@lru_cache(maxsize=None)
def moves(role: str | None, costs: RepairCosts) -> tuple[tuple[int, int, int, str, tuple[int, ...]], ...]:
    """All ways to take a turn: (state before, state after, cost, action,
    inserted roles), cheapest first for each pair of states."""
    known = STATES.index(role) if role in STATES[1:] else None
    found = []
    for after in (SYSTEM, USER, ASSISTANT):
        label = 0 if after == known else costs.name if known is None else costs.relabel
        for before in range(4):
            missing = _gaps(before, after)
            ways = [] if missing is None else [
                (label + costs.insert * len(missing), "keep" if not label else "relabel", missing)]
            if before == after:
                ways.append((label + costs.merge, "merge", ()))
            found += [(before, after, *min(ways))] if ways else []
    return tuple(found)


def closing_costs(costs: RepairCosts) -> np.ndarray:
    """Cost of the empty turns that complete a conversation in each state."""
    return np.array([0, 2 * costs.insert, costs.insert, 0])


def segment_matrix(roles: list[str | None], costs: RepairCosts) -> np.ndarray:
    """Cheapest cost from each state before the turns to each state after."""
    total = np.where(np.eye(4, dtype=bool), 0, _FAR)
    for role in roles:
        step = np.full((4, 4), _FAR)
        for before, after, cost, _, _ in moves(role, costs):
            step[before, after] = cost
        total = np.minimum((total[:, :, None] + step[None]).min(axis=1), _FAR)
    return total


def repair(roles: list[str | None], costs: RepairCosts, before: int = START,
           ending: np.ndarray | None = None) -> list[tuple[int, str, tuple[int, ...]]]:
    """(role, action, inserted roles before it) for each turn, at least cost.
    Of equal repairs the one that first takes the lowest state wins."""
    togo = [closing_costs(costs) if ending is None else ending]
    for role in reversed(roles):
        cost = np.full(4, _FAR)
        for start, after, price, _, _ in moves(role, costs):
            cost[start] = min(cost[start], price + togo[-1][after])
        togo.append(cost)
    togo.pop()
    chosen = []
    for role in roles:
        rest = togo.pop()
        _, after, _, action, missing = min(
            (m for m in moves(role, costs) if m[0] == before), key=lambda m: (m[2] + rest[m[1]], m[1]))
        chosen.append((after, action, missing))
        before = after
    return chosen


def _numbered(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Turns with their position in the conversation, its segment and length.
    Positions come from counts per block of turn numbers, so no task sorts a
    whole long conversation."""
    base = turns.select("conv_id", "turn", "role", "text", F.floor(F.col("turn") / segment_turns).alias("block"))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    blocks = base.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("conv_id").alias("c"), F.col("block").alias("b"),
        F.coalesce(F.sum("n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    placed = base.withColumn("number", F.row_number().over(within)).join(
        blocks, F.expr("conv_id <=> c AND block <=> b"))
    position = F.col("offset") + F.col("number") - 1
    return placed.select("conv_id", "turn", "role", "text", position.cast("bigint").alias("position"),
                         F.floor(position / segment_turns).alias("segment"), "turns")


def segment_states(numbered: DataFrame, costs: RepairCosts, segment_turns: int) -> DataFrame:
    """For conversations of several segments, the states at the cuts: conv_id,
    segment, before and after."""

    def matrix(group: pd.DataFrame) -> pd.DataFrame:
        roles = [r if isinstance(r, str) else None for r in group.sort_values("position")["role"]]
        return pd.DataFrame({"conv_id": group["conv_id"].iloc[:1], "segment": group["segment"].iloc[:1],
                             "costs": [segment_matrix(roles, costs).ravel().tolist()]})

    def cuts(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("segment")
        steps = [np.array(c).reshape(4, 4) for c in group["costs"]]
        togo = [closing_costs(costs)]
        for step in reversed(steps[1:]):
            togo.append((step + togo[-1]).min(axis=1))
        states = [START]
        for step in steps:
            states.append(int((step[states[-1]] + togo.pop()).argmin()))
        return pd.DataFrame({"conv_id": group["conv_id"], "segment": group["segment"],
                             "before": states[:-1], "after": states[1:]})

    long = numbered.where(F.col("turns") > segment_turns).select("conv_id", "segment", "position", "role")
    return (long.groupBy("conv_id", "segment").applyInPandas(matrix, "conv_id bigint, segment bigint, costs array<bigint>")
            .groupBy("conv_id").applyInPandas(cuts, "conv_id bigint, segment bigint, before int, after int"))


def format_conversations(turns: DataFrame, costs: RepairCosts = RepairCosts(),
                         segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per input turn: conv_id, position (from 0), turn, role (as
    given), new_role, action (keep, merge or relabel), inserted (number of
    empty turns put before or, at the end, after it) and rendered.

    The ``rendered`` pieces of a conversation, joined by position, are its
    training text: ``<|role|>``, a line end, the text and a line end for each
    turn; a merged turn continues the one before. ``<|`` inside a text is
    written ``< |``, so that no text can pose as a turn.

    Turns are ordered by number, nulls first, then role and text; repeated
    turns are merged like any others. Null texts are empty. A null conv_id is
    one conversation.
    """
    numbered = _numbered(turns, segment_turns)
    known = segment_states(numbered, costs, segment_turns).select(
        F.col("conv_id").alias("c"), F.col("segment").alias("s"), "before", "after")
    ready = (
        numbered.join(known, F.expr("conv_id <=> c AND segment = s"), "left").drop("c", "s")
        .repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "position"))
    schema = ("conv_id bigint, position bigint, turn bigint, role string, new_role string, action string, "
              "inserted int, rendered string")

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        for frame in frames:
            done: list[tuple] = []
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                if held and (row.conv_id, row.segment) != (held[0].conv_id, held[0].segment):
                    done += _rendered(held, costs)
                    held = []
                held.append(row)
            yield pd.DataFrame(done, columns=_COLUMNS)
        yield pd.DataFrame(_rendered(held, costs), columns=_COLUMNS)

    return ready.mapInPandas(render, schema)


_COLUMNS = ["conv_id", "position", "turn", "role", "new_role", "action", "inserted", "rendered"]


def _whole(value: float | None) -> int | None:
    """pandas turns whole numbers into floats where a column has nulls."""
    return None if value is None else int(value)


def _header(role: int) -> str:
    return f"<|{STATES[role]}|>\n"


def _rendered(rows: list, costs: RepairCosts) -> list[tuple]:
    """Output rows of one segment."""
    if not rows:
        return []
    before, ending = START, None
    if rows[0].after is not None:
        before = int(rows[0].before)
        ending = np.where(np.arange(4) == int(rows[0].after), 0, _FAR)
    out = []
    for row, (role, action, missing) in zip(rows, repair([r.role for r in rows], costs, before, ending)):
        text = (row.text or "").replace("<|", "< |") + "\n"
        piece = "".join(_header(r) + "\n" for r in missing) + ("" if action == "merge" else _header(role)) + text
        inserted = len(missing)
        if row.position == row.turns - 1 and role != ASSISTANT:
            closing = (USER, ASSISTANT) if role == SYSTEM else (ASSISTANT,)
            piece += "".join(_header(r) + "\n" for r in closing)
            inserted += len(closing)
        out.append((_whole(row.conv_id), row.position, _whole(row.turn), row.role, STATES[role], action, inserted, piece))
    return out
