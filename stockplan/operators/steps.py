"""Events as functions on states, composed many at a time.

With n states, what an event does is a row of n codes, one for each state it may find. A code says
which state follows and how that came about (``FIRED`` to ``INVALID``). ``Moves`` holds many such
functions as arrays, with a count for each state they may start from; composing two of them adds
the counts along the way. Composition may be grouped freely as long as the order stays, so long
histories are cut anywhere, composed in parts, and put together again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How an event ends in a state: a rule leads to a state; a rule without destination fires; guards
# hold all rules back; or there is no rule. A code is the kind times n, plus the state that follows.
FIRED, UNMOVED, GUARDED, INVALID = range(4)


@dataclass(frozen=True)
class Rule:
    rule_no: int
    trigger: str
    source: str
    dest: str | None
    conditions: tuple[str, ...]
    unless: tuple[str, ...]


@dataclass(frozen=True)
class Machine:
    rules: tuple[Rule, ...]
    states: tuple[str, ...]
    initial: str

    @cached_property
    def places(self) -> dict[str, int]:
        return {state: i for i, state in enumerate(self.states)}

    @cached_property
    def by_trigger(self) -> dict[str, list[Rule]]:
        found: dict[str, list[Rule]] = {}
        for rule in self.rules:
            found.setdefault(rule.trigger, []).append(rule)
        return found

    def index(self, state: str) -> int:
        return self.places[state]

    def step(self, trigger: str | None, facts: list[str] | None) -> list[int]:
        """The codes of an event."""
        n, facts = len(self.states), set(facts or ())
        codes = [INVALID * n + i for i in range(n)]
        for rule in self.by_trigger.get(trigger, ()):
            holds = facts.issuperset(rule.conditions) and facts.isdisjoint(rule.unless)
            for i in range(n) if rule.source == "*" else (self.index(rule.source),):
                if codes[i] < GUARDED * n:
                    continue  # an earlier rule fired
                if not holds:
                    codes[i] = GUARDED * n + i
                elif rule.dest is None:
                    codes[i] = UNMOVED * n + i
                else:
                    codes[i] = FIRED * n + (i if rule.dest == "=" else self.index(rule.dest))
        return codes

    def open_triggers(self, state: str) -> list[str]:
        """The triggers with a rule for ``state``, in the order in which triggers are declared."""
        return [t for t, rules in self.by_trigger.items() if any(r.source in (state, "*") for r in rules)]


def what_happened(trigger: str, facts: str) -> Column:
    """All that rules look at in an event, as one small text. Rules stay out of the query plan;
    ``step_codes`` looks them up once for each distinct text."""
    return F.to_json(F.struct(F.col(trigger).alias("trigger"), F.array_sort(F.array_distinct(facts)).alias("facts")))


def step_codes(machine: Machine, happened: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The codes of many events: one row for each."""
    if isinstance(happened, pa.ChunkedArray):
        happened = happened.combine_chunks()
    coded = happened.dictionary_encode()
    events = [json.loads(x) for x in coded.dictionary.to_pylist()]
    table = [machine.step(e.get("trigger"), e.get("facts")) for e in events]
    return np.array(table, np.int32).reshape(-1, len(machine.states))[coded.indices.to_numpy()]


def with_steps(events: DataFrame, machine: Machine, trigger: str = "trigger", facts: str = "facts") -> DataFrame:
    """Add each event's function as ``fn``, a struct of the arrays ``next`` and ``invalid``."""
    n = len(machine.states)

    def look_up(happened: pa.Array) -> pa.Array:
        codes = step_codes(machine, happened)
        return pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * n, codes.ravel())

    looked_up = events.withColumn("codes_", F.arrow_udf(look_up, "array<int>")(what_happened(trigger, facts)))
    after = F.transform("codes_", lambda c: (c % n).cast("int"))
    invalid = F.transform("codes_", lambda c: (c >= INVALID * n).cast("int"))
    return looked_up.withColumn("fn", F.struct(after.alias("next"), invalid.alias("invalid"))).drop("codes_")


@dataclass
class Moves:
    """Functions on states, one for each row of ``after``, with what they count on the way."""

    after: np.ndarray
    count: np.ndarray

    def __len__(self) -> int:
        return len(self.after)

    def __getitem__(self, rows) -> Moves:
        return Moves(self.after[rows], self.count[rows])

    def __setitem__(self, rows, moves: Moves) -> None:
        self.after[rows], self.count[rows] = moves.after, moves.count

    def then(self, later: Moves) -> Moves:
        """Row by row, first these and then ``later``."""
        along = np.take_along_axis
        return Moves(along(later.after, self.after, 1), self.count + along(later.count, self.after, 1))

    def states_from(self, start: int) -> np.ndarray:
        """The state before each function when they act in turn, the first on ``start``. Each round
        composes twice as many neighbours."""
        whole, step = self, 1
        while step < len(self):
            whole = whole.followed(step)
            step *= 2
        return np.append(start, whole.after[:-1, start])

    def followed(self, step: int) -> Moves:
        """Each row composed with the one ``step`` rows before it, if there is one."""
        out = self[np.arange(len(self))]
        out[step:] = self[:-step].then(self[step:])
        return out

    @classmethod
    def none(cls, rows: int, n: int) -> Moves:
        return cls(np.tile(np.arange(n, dtype=np.int32), (rows, 1)), np.zeros((rows, n), np.int64))

    def by_group(self, group: np.ndarray) -> Moves:
        """The rows of each group composed in order. Equal groups stand together; neighbours are
        composed in pairs until one row is left of each."""
        moves = self
        while True:
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            place = np.arange(len(group)) - np.repeat(starts, np.diff(starts, append=len(group)))
            if not place.any():
                return moves
            first = np.flatnonzero(place % 2 == 0)
            paired = np.append(place, 0)[first + 1] % 2 == 1
            joined = moves[first]
            joined[paired] = joined[paired].then(moves[first[paired] + 1])
            moves, group = joined, group[first]


@dataclass
class SharedLog:
    """Functions that act on every history, of which any stretch can be composed in a few steps:
    level k holds the stretches of 2^k functions from each place on."""

    moves: Moves
    levels: list[Moves] = field(default_factory=list)

    def between(self, low: np.ndarray, high: np.ndarray) -> Moves:
        """What the functions from place ``low`` up to ``high`` do together, for many stretches."""
        out, at, level = Moves.none(len(low), self.moves.after.shape[1]), low.copy(), 0
        while (1 << level) <= (high - low).max(initial=0):
            if level == len(self.levels):
                last = self.levels[-1] if level else None
                half = 1 << level >> 1
                self.levels.append(last[:-half].then(last[half:]) if level else self.moves)
            on = ((high - low) >> level) & 1 == 1
            out[on] = out[on].then(self.levels[level][at[on]])
            at[on] += 1 << level
            level += 1
        return out

    def merged_into(self, histories: Moves, group: np.ndarray, at: np.ndarray, width: int = 0) -> Moves:
        """Each group's functions in order, with all of the log in between. ``at`` is how many
        functions of the log come before each one, which takes the place of the next ``width``."""
        first = np.diff(group, prepend=-1) != 0
        low = np.where(first, 0, np.roll(at, 1) + width)
        whole = self.between(low, at).then(histories).by_group(group)
        last = at[np.roll(first, -1)] + width
        return whole.then(self.between(last, np.full_like(last, len(self.moves))))
