"""Repair the structure of conversations with the fewest edits.

A repaired conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. Blank and repeated turns go; others may be kept, given another role or
deleted, and empty turns may be inserted, each edit at a cost.

A table of least costs, filled from the last turn to the first, says which edits lie on a
cheapest way to repair the conversation. Where several ways cost the same, the edits themselves
are ranked: first by their own letter, then by the letters of 2, 4, 8, ... edits from there on,
each time by joining the ranks of two halves. The ranks choose the way with the least letters,
and pointers over 1, 2, 4, ... edits, doubled along with the ranks, lead through it. All
conversations of a batch are worked on at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

REPAIRS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)
# What each edit costs, and what a truncated turn adds unless it is deleted.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# Where a repair stands: before the first turn, or after a turn of this role. The letters of the
# edits are in the order in which ties are decided.
START, SYSTEM, USER, ASSISTANT = range(4)
LETTERS = "DIKR"
_AFTER = np.array([USER, USER, ASSISTANT, USER])  # the role that can always come next
_FINAL = np.array([0, 2 * INSERT, INSERT, 0])  # the cost of ending there
_ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEVER = 1 << 40
_SPACES = " \t\n\x0b\f\r"
_TURNS_PER_CALL = 100_000


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (columns ``turn``, ``role`` and ``text``): its id and
    ``REPAIRS``.

    Turns are taken by number, nulls first, and equal numbers by role and text. The first fault
    of each turn counts: ``blank`` (nothing but white space), ``duplicate`` (role and text seen
    earlier) or ``truncated`` (no final ``.``, ``!`` or ``?``). ``gaps`` are missing turn numbers,
    ``illegal`` neighbouring turns whose roles may not follow each other. Roles are told by their
    first letter. ``audit`` has a letter for each edit: K(eep), R(erole), D(elete), I(nsert).

    Null roles and texts count as empty, and null ids are one conversation. Other columns are
    ignored. An empty table gives an empty result. A repaired conversation is one value, so its
    turns are held by one task.
    """
    of_text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *of_text)
    whole = turns.groupBy(id_col).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    schema = StructType([StructField(id_col, turns.schema[id_col].dataType), *StructType.fromDDL(REPAIRS).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pa.compute.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // _TURNS_PER_CALL)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(low, high - low)
                made = _repair([[tuple(t.values()) for t in c] for c in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(x, f.type) for x, f in zip(made, list(arrow)[1:])]], schema=arrow)

    return whole.mapInArrow(run, schema)


def _repair(conversations: list[list[tuple]]) -> list[list]:
    """The columns of ``REPAIRS`` for conversations of (turn, role, text)."""
    counts, faults, roles = [], [], []
    for turns in conversations:
        own = _faults(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        initials = [r[:1] for _, r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts.append((gaps, own.count("b"), own.count("d"), own.count("t"), illegal))
        faults.append(own)
        roles.append([_ROLES.get(i, START) for i in initials])
    costs, audits = [0] * len(conversations), [""] * len(conversations)
    # Conversations of similar length go together, so that a long one does not stretch the rest.
    sizes = np.array([len(c).bit_length() for c in conversations])
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        for i, cost, audit in zip(chosen, *cheapest_edits([roles[i] for i in chosen], [faults[i] for i in chosen])):
            costs[i], audits[i] = cost, audit
    repaired = [_edited(turns, audit) for turns, audit in zip(conversations, audits)]
    return [*map(list, zip(*counts)), costs, audits, repaired]


def _faults(turns: list[tuple]) -> str:
    """A letter for each turn: b(lank), d(uplicate), t(runcated) or '-'."""
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(_SPACES)[-1:]
        out.append("b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t")
        seen.add((role, text))
    return "".join(out)


def _edited(turns: list[tuple], audit: str) -> list[dict]:
    """The turns that ``audit`` leaves or makes."""
    rest, out = iter(turns), []
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(rest)
        if letter in "IR":
            role = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        if letter != "D":
            out.append({"role": role, "text": text})
    return out


def cheapest_edits(roles: Sequence[Sequence[int]], faults: Sequence[str]) -> tuple[list[int], list[str]]:
    """For each conversation, given the role and the fault of each turn: the least cost of a
    repair, and the least letters of the repairs at that cost."""
    sizes = np.array([len(r) for r in roles])
    role = np.concatenate([*map(np.asarray, roles), []]).astype(int)
    fault = np.frombuffer("".join(faults).encode(), "S1")
    # One place before each turn and one after the last; four nodes at each place.
    first = np.cumsum(sizes + 1) - (sizes + 1)
    last = first + sizes
    place = np.arange(len(role)) + np.repeat(np.arange(len(sizes)), sizes)

    using = np.where(fault == b"t", TRUNCATED, np.where(fault == b"-", 0, _NEVER))
    stand = np.arange(4)
    fits = (role[:, None] == _AFTER) | ((stand == START) & (role[:, None] == SYSTEM))
    keep = np.where(fits, using[:, None], _NEVER)
    cost = np.zeros((len(role) + len(sizes), 4), int)
    cost[last] = _FINAL
    turn_at = np.zeros(len(cost), int)
    turn_at[place] = np.arange(len(role))
    for back in range(1, sizes.max(initial=0) + 1):
        at = last[sizes >= back] - back
        turn, after = turn_at[at], cost[at + 1]
        kept = keep[turn] + np.take_along_axis(after, role[turn, None], 1)
        best = np.minimum(np.minimum(after + DELETE, kept), after[:, _AFTER] + using[turn, None] + REROLE)
        once = np.minimum(best, best[:, _AFTER] + INSERT)
        cost[at] = np.minimum(once, best[:, _AFTER[_AFTER]] + 2 * INSERT)

    # All edits on cheapest ways, by node and letter: where from, where to, which letter.
    flat, node = cost.ravel(), np.arange(cost.size).reshape(cost.shape)
    here, there = node[place], node[place + 1]
    edits = [
        (here, there, np.full_like(here, DELETE)),
        (node, node[:, _AFTER], np.full_like(node, INSERT)),
        (here, np.take_along_axis(there, role[:, None], 1) + 0 * here, keep),
        (here, there[:, _AFTER], np.broadcast_to(using[:, None] + REROLE, here.shape)),
    ]
    source, target, letter = [], [], []
    for i, (a, b, price) in enumerate(edits):
        on = flat[a] == price + flat[b]
        source.append(a[on])
        target.append(b[on])
        letter.append(np.full(on.sum(), i + 1))
    source, target, rank = map(np.concatenate, (source, target, letter))
    letters = np.array(["", *LETTERS])[np.append(rank, 0)]

    # The last entry stands for the end: it follows itself and ranks before all edits.
    end = len(source)
    follow = np.append(_least(source, rank, cost.size, end)[target], end)
    rank, jumps = np.append(rank, 0), []
    while True:
        jumps.append(follow)
        _, rank = np.unique(rank * (rank.max() + 1) + rank[follow], return_inverse=True)
        if (follow == end).all():
            break
        follow = follow[follow]
    way = _least(source, rank[:-1], cost.size, end)[node[first, START]][:, None]
    for jump in jumps:
        way = np.hstack([way, jump[way]])
    return cost[first, START].tolist(), ["".join(x) for x in letters[way]]


def _least(source: np.ndarray, rank: np.ndarray, nodes: int, end: int) -> np.ndarray:
    """For each node, its edit of least rank, or ``end``."""
    order = np.lexsort((rank, source))
    starts, at = np.unique(source[order], return_index=True)
    out = np.full(nodes, end)
    out[starts] = order[at]
    return out
