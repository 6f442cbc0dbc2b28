"""State replay against a plain-Python replay of the same rules, on the real tables and on
small hand-made histories."""

from __future__ import annotations

import datetime as dt

import pytest

from stockplan.operators import states
from stockplan.sources.tables import read_table


def brute_force(rules, events, initial):
    out = {}
    for key, ts, eid, trig, facts in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        st, n, inv, last = out.get(key, (initial, 0, 0, None))
        facts = set(facts or [])
        cands = [r for r in sorted(rules) if r[1] == trig and r[2] in (st, "*")]
        if not cands:
            inv += 1
        else:
            for r in cands:
                if all(c in facts for c in r[4]) and not any(u in facts for u in r[5]):
                    if r[3] not in (None, "="):
                        st = r[3]
                    break
        out[key] = (st, n + 1, inv, ts if last is None or ts > last else last)
    return sorted((k, *v) for k, v in out.items())


RULE_SCHEMA = "rule_no long, trigger string, source string, dest string, conditions array<string>, unless array<string>"
EVENT_SCHEMA = "po_id long, ts timestamp_ntz, event_id long, trigger string, facts array<string>"


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_replay_matches_brute_force(spark, data_root, table):
    folder = f"{data_root}/{table}"
    rules_df = read_table(spark, folder, "po_transitions")
    events_df = read_table(spark, folder, "po_events")
    rules = [tuple(r) for r in rules_df.select("rule_no", "trigger", "source", "dest", "conditions", "unless").collect()]
    events = [tuple(r) for r in events_df.select("po_id", "ts", "event_id", "trigger", "facts").collect()]
    got = sorted(tuple(r) for r in states.replay_states(events_df, states.compile_rules(rules_df, "draft")).collect())
    assert got == brute_force(rules, events, "draft")


def test_small_history_rules(spark):
    rules = [
        (1, "go", "a", "b", [], []),
        (2, "go", "b", "=", ["hold"], []),
        (3, "go", "b", "c", [], ["stop"]),
        (4, "note", "*", None, [], []),
        (5, "kill", "*", "dead", [], ["safe"]),
    ]
    t = dt.datetime(2021, 1, 1)
    events = [
        (1, t, 1, "go", None),                                   # a -> b
        (1, t, 2, "go", ["hold"]),                               # b stays (=)
        (1, t + dt.timedelta(days=1), 3, "go", ["stop"]),        # no rule fires: stays b
        (1, t + dt.timedelta(days=2), 4, "note", []),            # null dest: no change
        (1, t + dt.timedelta(days=3), 5, "bogus", []),           # invalid
        (1, t + dt.timedelta(days=3), 6, "go", []),              # b -> c
        (1, t + dt.timedelta(days=4), 7, "go", []),              # invalid from c
        (2, t + dt.timedelta(hours=5), 2, "kill", ["safe"]),     # stays a
        (2, t + dt.timedelta(hours=1), 9, "go", []),             # earlier ts applies first: a -> b
        (3, t, 1, "kill", []),                                   # a -> dead
    ]
    rules_df = spark.createDataFrame(rules, RULE_SCHEMA)
    events_df = spark.createDataFrame(events, EVENT_SCHEMA)
    got = sorted(tuple(r) for r in states.replay_states(events_df, states.compile_rules(rules_df, "a")).collect())
    assert got == brute_force(rules, events, "a")
    assert [g[1] for g in got] == ["c", "b", "dead"] and got[0][3] == 2


def test_goto_triggers_and_raise_on_invalid(spark):
    rules = spark.createDataFrame([(1, "go", "a", "b", [], [])], RULE_SCHEMA)
    machine = states.with_goto_triggers(states.compile_rules(rules, "a"))
    t = dt.datetime(2021, 1, 1)
    events = spark.createDataFrame(
        [(1, t, 1, "to_b", None), (1, t, 2, "to_a", None), (2, t, 3, "go", None), (2, t, 4, "go", None)], EVENT_SCHEMA
    )
    got = {r.po_id: (r.state, r.invalid) for r in states.replay_states(events, machine).collect()}
    assert got == {1: ("a", 0), 2: ("b", 1)}
    with pytest.raises(Exception, match="invalid trigger"):
        states.replay_states(events, machine, on_invalid="raise").collect()
