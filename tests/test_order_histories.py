"""Purchase-order histories, cycles and strict streams, against a plain replay of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockplan.operators import states as st
from stockplan.plans import events as jobs
from stockplan.plans import params as P
from stockplan.sources.tables import read_table
from stockplan.streaming import sinks
from stockplan.streaming.states import track_strictly


def outcome(rules, state, trigger, facts):
    """Candidate rules exist, and the state after the event."""
    candidates = [r for r in rules if r.trigger == trigger and r.source in (state, "*")]
    for r in candidates:
        if set(r.conditions or ()) <= facts and not set(r.unless or ()) & facts:
            return True, state if r.dest in (None, "=") else r.dest
    return bool(candidates), state


def tables(spark, folder):
    rules = read_table(spark, folder, "po_transitions").orderBy("rule_no").collect()
    return rules, read_table(spark, folder, "po_events").collect()


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_history_equals_a_replay(spark, data_root, table):
    folder = f"{data_root}/{table}"
    rules, events = tables(spark, folder)
    passes = {(name, source): path for name, source, path in P.PO_PASSES}
    steps = {e.po_id: [["draft", None, None, None]] for e in events}
    for e in sorted(events, key=lambda e: (e.ts is not None, e.ts, e.event_id)):
        own = steps[e.po_id]
        valid, after = outcome(rules, own[-1][0], e.trigger, set(e.facts or ()))
        path = [after] if valid else passes.get((e.trigger, own[-1][0]), ())
        for state in path:
            if state != own[-1][0]:
                own[-1][3] = e.ts
                own.append([state, e.event_id, e.ts, None])
    want = {(po, i, *step) for po, own in steps.items() for i, step in enumerate(own, 1)}
    rows = [tuple(r) for r in jobs.po_state_history(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_strict_stream_halts_orders_across_restarts(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    rules, events = tables(spark, folder)
    want = {}
    for e in sorted(events, key=lambda e: e.event_id):
        state, applied, by, name = want.get(e.po_id, ("draft", 0, None, None))
        if by is None:
            valid, after = outcome(rules, state, e.trigger, set(e.facts or ()))
            want[e.po_id] = (after, applied + 1, None, None) if valid else (state, applied, e.event_id, e.trigger)
    machine = st.compile_rules(read_table(spark, folder, "po_transitions"), "draft")
    rows, middle = read_table(spark, folder, "po_events"), sorted(e.event_id for e in events)[len(events) // 2]
    for part in (F.col("event_id") < middle, F.col("event_id") >= middle):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        sinks.run_changes(track_strictly(sinks.read_stream(spark, f"{scratch}/in"), machine), f"{scratch}/out", f"{scratch}/cp", ["po_id"])
    found = sinks.read_changes(spark, f"{scratch}/out", ["po_id"], "po_id long, state string, applied long, halted_by long, halted_trigger string")
    assert {r.po_id: tuple(r)[1:] for r in found.collect()} == want
    failing = track_strictly(sinks.read_stream(spark, f"{scratch}/in"), machine, on_invalid="raise")
    with pytest.raises(Exception, match="invalid trigger '.*' in state '.*'"):
        sinks.run_changes(failing, f"{scratch}/out2", f"{scratch}/cp2", ["po_id"])


def test_cycle_counts_laps_and_holds(spark):
    rows = [(1, "next", None)] * 7 + [(2, "next", ["on_hold", None])] + [(3, "next", [None])] * 4 + [(3, "other", [])]
    events = spark.createDataFrame(rows, "po_id long, trigger string, facts array<string>")
    found = {tuple(r) for r in st.walk_cycle(events, "next", list("abcdefg"), unless="on_hold").collect()}
    assert found == {(1, "a", 7, 1), (2, "a", 0, 0), (3, "e", 4, 0)}
