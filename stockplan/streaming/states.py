"""Entity states tracked incrementally over an event stream.

Within a micro-batch, an entity's events are composed into one function on states, which then acts
on the state that earlier batches left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockplan.operators.steps import FIRED, INVALID, Machine, Moves, step_codes, what_happened

STATE_SCHEMA = "state int, events long, invalid long, last_ts timestamp_ntz"


def _arrived(batches: Iterator[pd.DataFrame], machine: Machine, order: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    """An entity's events of one batch in order, and their codes."""
    events = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="mergesort", ignore_index=True)
    return events, step_codes(machine, pa.array(events["happened"], pa.string()))


def track_states(
    events: DataFrame,
    machine: Machine,
    key: str = "po_id",
    ts: str = "ts",
    tiebreak: str = "event_id",
    trigger: str = "trigger",
    facts: str = "facts",
) -> DataFrame:
    """One state per entity kept across micro-batches. Each batch's events of an entity are
    applied in ``(ts, tiebreak)`` order on top of the state left by earlier batches, so an
    event arriving after a later one is applied on arrival."""
    names, n, start = list(machine.states), len(machine.states), machine.index(machine.initial)
    out_schema = f"{key} long, state string, events long, invalid long, last_ts timestamp_ntz"

    def update(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        at, count, invalid, last = state.get if state.exists else (start, 0, 0, None)
        arrived, codes = _arrived(batches, machine, ["ts", "id"])
        whole = Moves(codes % n, (codes >= INVALID * n).astype(np.int64)).by_group(np.zeros(len(codes), int))
        at, invalid, count = int(whole.after[0, at]), invalid + int(whole.count[0, at]), count + len(codes)
        newest = arrived["ts"].max()
        last = newest if last is None or (pd.notna(newest) and newest > last) else last
        state.update((at, count, invalid, last))
        yield pd.DataFrame({key: [k[0]], "state": [names[at]], "events": [count], "invalid": [invalid], "last_ts": [last]})

    happened = events.select(key, F.col(ts).alias("ts"), F.col(tiebreak).alias("id"), what_happened(trigger, facts).alias("happened"))
    return happened.groupBy(key).applyInPandasWithState(update, out_schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def track_strictly(
    events: DataFrame,
    machine: Machine,
    key: str = "po_id",
    order: str = "event_id",
    trigger: str = "trigger",
    facts: str = "facts",
    on_invalid: str = "halt",
) -> DataFrame:
    """States tracked in order of arrival (``order``), in which an invalid trigger is never skipped.

    With ``on_invalid='halt'`` it halts its entity: that event and all later ones are not applied,
    and ``halted_by`` and ``halted_trigger`` name it. With ``'raise'`` the stream fails and names
    the trigger and the state. ``applied`` counts the events before the halt. States and halts
    are kept in the checkpoint, so a restart goes on from them.
    """
    if on_invalid not in ("halt", "raise"):
        raise ValueError(f"on_invalid must be 'halt' or 'raise', not {on_invalid!r}")
    names, n, start = list(machine.states), len(machine.states), machine.index(machine.initial)
    out_schema = f"{key} long, state string, applied long, halted_by long, halted_trigger string"

    def update(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        at, applied, halted, by, name = state.get if state.exists else (start, 0, False, None, None)
        arrived, codes = _arrived(batches, machine, ["id"])
        if not halted:
            before = Moves(codes % n, np.zeros(codes.shape, int)).states_from(at)
            found = codes[np.arange(len(codes)), before]
            invalid = np.flatnonzero(found >= INVALID * n)
            halted = len(invalid) > 0
            done = int(invalid[0]) if halted else len(codes)
            at, applied = int(before[done] if halted else found[-1] % n), applied + done
            if halted:
                event = arrived.iloc[done]
                by, name = int(event["id"]), None if pd.isna(event["name"]) else event["name"]
                if on_invalid == "raise":
                    raise ValueError(f"invalid trigger {name!r} in state {names[at]!r} of {key} {k[0]}")
        state.update((at, applied, halted, by, name))
        yield pd.DataFrame(
            {key: [k[0]], "state": [names[at]], "applied": [applied], "halted_by": pd.array([by], "Int64"), "halted_trigger": [name]}
        )

    happened = events.select(key, F.col(order).alias("id"), F.col(trigger).alias("name"), what_happened(trigger, facts).alias("happened"))
    return happened.groupBy(key).applyInPandasWithState(
        update, out_schema, "state int, applied long, halted boolean, by long, name string", "update", GroupStateTimeout.NoTimeout
    )


def state_notices(
    events: DataFrame,
    machine: Machine,
    key: str = "po_id",
    order: str = "event_id",
    ts: str = "ts",
    trigger: str = "trigger",
    facts: str = "facts",
) -> DataFrame:
    """Two rows, ``kind`` exit and enter, each time a rule takes an entity from a state to a state,
    which may be the same one. Events apply in order of arrival (``order``); those that are
    invalid, held back by guards or without a destination give no row.

    An append stream: each notice comes out once, in the batch that brings its event.
    """
    names, n, start = np.array(machine.states), len(machine.states), machine.index(machine.initial)
    out_schema = f"{order} long, kind string, {key} long, state string, trigger string, ts timestamp_ntz"

    def update(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        at = state.get[0] if state.exists else start
        arrived, codes = _arrived(batches, machine, ["id"])
        before = Moves(codes % n, np.zeros(codes.shape, int)).states_from(at)
        found = codes[np.arange(len(codes)), before]
        state.update((int(found[-1] % n),))
        fired = found // n == FIRED
        moved = arrived[fired]
        for kind, which in (("exit", before[fired]), ("enter", found[fired] % n)):
            yield pd.DataFrame(
                {order: moved["id"], "kind": kind, key: k[0], "state": names[which], "trigger": moved["name"], "ts": moved["ts"]}
            )

    happened = events.select(
        key, F.col(order).alias("id"), F.col(ts).alias("ts"), F.col(trigger).alias("name"), what_happened(trigger, facts).alias("happened")
    )
    return happened.groupBy(key).applyInPandasWithState(update, out_schema, "state int", "append", GroupStateTimeout.NoTimeout)
