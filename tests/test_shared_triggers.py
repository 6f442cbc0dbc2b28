"""Triggers sent to all orders, notices of states and open triggers, against a plain replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockplan.operators import states as st
from stockplan.operators.steps import Machine, Rule
from stockplan.plans import events as jobs
from stockplan.sources.tables import read_table
from stockplan.streaming import sinks
from stockplan.streaming.messages import BODY_OPTIONS, publish_notices
from stockplan.streaming.states import state_notices

EVENTS = "po_id long, ts timestamp_ntz, event_id long, trigger string, facts array<string>, to_all boolean, place string"


def fired(machine, state, trigger, facts):
    """The rule that fires, None if guards hold all back, or False if there is none."""
    rules = [r for r in machine.rules if r.trigger == trigger and r.source in (state, "*")]
    held = [r for r in rules if set(r.conditions) <= facts and not set(r.unless) & facts]
    return held[0] if held else None if rules else False


def after(rule, state):
    return state if not rule or rule.dest in (None, "=") else rule.dest


def plain_shared(machine, events):
    """A replay in which every entity has its own copy of each shared event."""
    want = {}
    for key in {e[0] for e in events}:
        state, accepted, refused = machine.initial, 0, 0
        for e in sorted((e for e in events if e[5] or e[0] == key), key=lambda e: (e[1], e[2])):
            rule = fired(machine, state, e[3], set(e[4] or ()))
            state = after(rule, state)
            accepted, refused = accepted + bool(e[5] and rule), refused + bool(e[5] and not rule)
        want[key] = (state, accepted, refused)
    return want


@pytest.fixture(scope="module")
def machine():
    rng = random.Random(3)
    rules = [
        Rule(i, rng.choice("xyz"), rng.choice(["a", "b", "c", "*"]), rng.choice(["a", "b", "c", "=", None]), rng.choice([(), ("ok",)]), rng.choice([(), ("stop",)]))
        for i in range(14)
    ]
    return Machine(tuple(rules), ("a", "b", "c"), "a")


@pytest.mark.parametrize("share, size", [(0.3, 600), (0.0, 50), (1.0, 50), (0.02, 3000), (0.5, 0)])
def test_shared_events_reach_every_entity_in_order(spark, machine, share, size):
    rng = random.Random(size)
    start = dt.datetime(2021, 5, 1)
    rows = [
        (
            rng.choice([1, 1, 1, *range(2, 60)]), start + dt.timedelta(seconds=rng.randrange(400)), i, rng.choice("xyzw"),
            rng.choice([None, [], ["ok"], ["stop", None], ["ok", "stop"]]), rng.random() < share or None, "x",
        )
        for i in range(size)
    ]
    events = spark.createDataFrame(rows, EVENTS).repartition(3)
    found = {r.po_id: tuple(r)[1:] for r in st.replay_with_shared(events, machine).collect()}
    assert found == plain_shared(machine, rows)


def test_one_entity_may_have_most_events(spark, machine):
    start = dt.datetime(2021, 5, 1)
    rows = [(i % 50 and 1, start, i, "xyz"[i * i % 3], ["ok"] if i % 7 else [], None, "x") for i in range(40_000)]
    state, invalid = {0: "a", 1: "a"}, {0: 0, 1: 0}
    for key, _, _, trigger, facts, *_ in rows:
        rule = fired(machine, state[key], trigger, set(facts))
        state[key], invalid[key] = after(rule, state[key]), invalid[key] + (rule is False)
    found = st.replay_states(spark.createDataFrame(rows, EVENTS), machine).collect()
    assert {r.po_id: (r.state, r.invalid) for r in found} == {k: (state[k], invalid[k]) for k in state}


def test_many_rules_stay_out_of_the_plan(spark):
    rows = [(i, f"t{i % 100}", f"s{i // 100}", f"s{(i // 100 + i % 100) % 100}", [], []) for i in range(10_000)]
    rules = spark.createDataFrame(rows, "rule_no long, trigger string, source string, dest string, conditions array<string>, unless array<string>")
    events = [(1, dt.datetime(2021, 5, 1), i, f"t{i}", None, None, "x") for i in range(100)]
    replay = st.replay_states(spark.createDataFrame(events, EVENTS), st.compile_rules(rules, "s0"))
    assert [tuple(r)[1:4] for r in replay.collect()] == [(f"s{sum(range(100)) % 100}", 100, 0)]
    assert len(replay._jdf.queryExecution().toString()) < 50_000


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_notices_come_once_across_restarts(spark, data_root, scratch, table):
    folder = f"{data_root}/{table}"
    machine = jobs.po_machine(spark, folder)
    events = read_table(spark, folder, "po_events")
    ordered = events.orderBy("event_id").collect()
    state, want = {}, []
    for e in ordered:
        before = state.get(e.po_id, "draft")
        rule = fired(machine, before, e.trigger, set(e.facts or ()))
        state[e.po_id] = after(rule, before)
        if rule and rule.dest is not None:
            want += [(e.event_id, kind, e.po_id, s, e.trigger, e.ts) for kind, s in (("exit", before), ("enter", state[e.po_id]))]
    cuts = [ordered[len(ordered) * i // 3].event_id for i in (1, 2)]
    for part in (F.col("event_id") < cuts[0], F.col("event_id").between(cuts[0], cuts[1] - 1), F.lit(False), F.col("event_id") >= cuts[1]):
        events.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        notices = state_notices(sinks.read_stream(spark, f"{scratch}/in"), machine)
        publish_notices(notices, f"{scratch}/out", f"{scratch}/cp", "orders")
    body = F.from_json("body", notices.schema, BODY_OPTIONS).alias("n")
    found = spark.read.parquet(f"{scratch}/out").select(body).select("n.*").collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert sorted(map(tuple, jobs.po_state_notices(spark, folder).collect())) == sorted(want)


def test_open_triggers_follow_the_declared_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rules = read_table(spark, folder, "po_transitions").orderBy("rule_no").collect()
    declared = list(dict.fromkeys(r.trigger for r in rules))
    found = jobs.po_open_triggers(spark, folder).collect()
    assert len(found) == read_table(spark, folder, "po_events").select("po_id").distinct().count()
    for r in found:
        accepted = {rule.trigger for rule in rules if rule.source in (r.state, "*")}
        assert r.triggers == [t for t in declared if t in accepted]
