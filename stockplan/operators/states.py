"""Entity state machines driven by event tables (purchase-order lifecycles).

Rules are rows ``(rule_no, trigger, source, dest, conditions, unless)``. For an event, the
candidates are the rules of its trigger whose source is the current state or ``*``, in
``rule_no`` order. No candidate: the event is invalid and changes nothing. Otherwise the
first candidate whose ``conditions`` all hold and whose ``unless`` all fail fires;
``dest`` ``=`` or null keeps the state, any other dest becomes the state; if none fires
the state stays. Guards are names looked up in the event's ``facts`` array.

Because the state set is finite, each event is a function from state to next state, looked up once
for each distinct trigger and facts. Functions compose, so a history is cut into parts that are
composed in parallel wherever its events lie, and only the parts come together for each entity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from stockplan.operators.steps import GUARDED, INVALID, Machine, Moves, Rule, SharedLog, step_codes, what_happened, with_steps
from stockplan.session import shared_root


def compile_rules(rules: DataFrame, initial: str) -> Machine:
    """Read a rule table into a machine; the state list is the initial
    state plus every named source and destination."""
    parsed = tuple(
        Rule(
            r["rule_no"], r["trigger"], r["source"], r["dest"],
            tuple(r["conditions"] or ()), tuple(r["unless"] or ()),
        )
        for r in rules.orderBy("rule_no").collect()
    )
    named = [s for r in parsed for s in (r.source, r.dest) if s not in (None, "*", "=")]
    return Machine(parsed, tuple(dict.fromkeys([initial, *named])), initial)


def with_goto_triggers(machine: Machine, prefix: str = "to_") -> Machine:
    """Add the shorthand ``to_<state>`` triggers: from any state straight to ``<state>``,
    after the declared rules."""
    extra = tuple(
        Rule(10**9 + i, f"{prefix}{state}", "*", state, (), ()) for i, state in enumerate(machine.states)
    )
    return Machine(machine.rules + extra, machine.states, machine.initial)


def _compose(first: Column, then: Column, n: int) -> Column:
    """Function ``then ∘ first`` over states 0..n-1, each a struct of next/invalid arrays."""
    idx = F.sequence(F.lit(0), F.lit(n - 1))
    def mid(s):
        return F.element_at(first["next"], s + 1)

    return F.struct(
        F.transform(idx, lambda s: F.element_at(then["next"], mid(s) + 1)).alias("next"),
        F.transform(
            idx, lambda s: F.element_at(first["invalid"], s + 1) + F.element_at(then["invalid"], mid(s) + 1)
        ).alias("invalid"),
    )


def _identity(n: int) -> Column:
    return F.struct(
        F.sequence(F.lit(0), F.lit(n - 1)).alias("next"),
        F.array_repeat(F.lit(0), n).alias("invalid"),
    )


def _fold(items: Column, n: int) -> Column:
    """Compose a sorted array of structs carrying a ``fn`` field, left to right."""
    return F.aggregate(items, _identity(n), lambda acc, x: _compose(acc, x["fn"], n))


def _made(part: pa.Array, moves: Moves, **others: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row for each entity in ``part``: what a stretch of its history does."""
    n = moves.after.shape[1]
    lists = [pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * n, x.ravel()) for x in (moves.after, moves.count)]
    place = pa.array(np.full(len(part), TaskContext.get().partitionId()), pa.int32())
    return pa.RecordBatch.from_arrays([part, place, *lists, *others.values()], names=["key", "place", "next", "count", *others])


def replay_states(
    events: DataFrame,
    machine: Machine,
    key: str = "po_id",
    ts: str = "ts",
    tiebreak: str = "event_id",
    trigger: str = "trigger",
    facts: str = "facts",
    on_invalid: str = "skip",
) -> DataFrame:
    """Each entity's state after its events in ``(ts, tiebreak)`` order: ``state``, ``events``,
    ``invalid`` (events with no candidate rule, skipped) and ``last_ts``. With
    ``on_invalid='raise'`` the job fails instead when any entity had an invalid event.

    Events are dealt by ranges of entity and time, so one entity's events may lie in many tasks,
    however short the time they fall in. Each task composes what it has of every entity.
    """
    if on_invalid not in ("skip", "raise"):
        raise ValueError(f"on_invalid must be 'skip' or 'raise', not {on_invalid!r}")
    n = len(machine.states)

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            keys, times = batch.column(0), batch.column(1)
            group = _groups(keys)
            codes = step_codes(machine, batch.column(2))
            moves = Moves(codes % n, (codes >= INVALID * n).astype(np.int64)).by_group(group)
            ends = np.append(np.flatnonzero(np.diff(group)), len(group) - 1)
            size = np.diff(ends, prepend=-1)
            batch_no = pa.array(np.full(len(ends), number, np.int32))
            yield _made(keys.take(pa.array(ends)), moves, batch=batch_no, events=pa.array(size), last_ts=times.take(pa.array(ends)))

    ranged = events.select(F.col(key).alias("key"), F.col(ts).alias("ts"), what_happened(trigger, facts).alias("happened"), F.col(tiebreak).alias("id"))
    ranged = ranged.repartitionByRange("key", "ts", "id").sortWithinPartitions("key", "ts", "id").drop("id")
    schema = StructType(
        [
            StructField("key", events.schema[key].dataType),
            *StructType.fromDDL("place int, next array<int>, count array<bigint>, batch int, events bigint").fields,
            StructField("last_ts", events.schema[ts].dataType),
        ]
    )
    parts = ranged.mapInArrow(compose, schema).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("place", "batch", "next", "count"))).alias("parts"),
        F.sum("events").alias("events"),
        F.max("last_ts").alias("last_ts"),
    )
    end = F.aggregate(
        "parts",
        F.struct(F.lit(machine.index(machine.initial)).alias("state"), F.lit(0).cast("long").alias("invalid")),
        lambda at, part: F.struct(
            F.element_at(part["next"], at["state"] + 1).alias("state"),
            (at["invalid"] + F.element_at(part["count"], at["state"] + 1)).alias("invalid"),
        ),
    )
    ended = parts.withColumn("end", end)
    invalid = F.col("end.invalid")
    if on_invalid == "raise":
        invalid = F.when(invalid == 0, invalid).otherwise(
            F.raise_error(F.concat(F.lit("invalid trigger for "), F.col("key").cast("string")))
        )
    return ended.select(
        F.col("key").alias(key), _name(machine, F.col("end.state")).alias("state"), "events", invalid.alias("invalid"), "last_ts"
    )


def _groups(keys: pa.Array) -> np.ndarray:
    """A number for each run of equal keys, from 0."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.cumsum(np.diff(codes, prepend=codes[:1]) != 0)


def _name(machine: Machine, number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in machine.states]), number + 1)


def replay_with_shared(
    events: DataFrame,
    machine: Machine,
    to_all: str = "to_all",
    key: str = "po_id",
    ts: str = "ts",
    tiebreak: str = "event_id",
    trigger: str = "trigger",
    facts: str = "facts",
) -> DataFrame:
    """States of entities that share some events: where ``to_all`` is true, an event goes to every
    entity found in ``events``, in ``(ts, tiebreak)`` order among its own. ``accepted`` counts
    the shared events for which a rule fired, ``refused`` the others.

    No entity gets its own copy of the shared events. Each task has a range of time; there it
    composes any stretch of shared events between an entity's own ones in a few steps. For the
    ranges in which an entity has no events, all entities use the same compositions.
    """
    n, start = len(machine.states), machine.index(machine.initial)
    of_key = StructField("key", events.schema[key].dataType)
    schema = StructType([of_key, *StructType.fromDDL("place int, next array<int>, count array<bigint>, shared bigint").fields])

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, arrow)
        if not table.num_rows:
            return
        codes, everyone = step_codes(machine, table["happened"]), table["to_all"].to_numpy()
        log = SharedLog(Moves(codes[everyone] % n, (codes[everyone] < GUARDED * n).astype(np.int64)))
        # A shared event leaves its own entity as it is here, as the log has it already.
        own = Moves.none(len(codes), n)
        own.after[~everyone] = codes[~everyone] % n
        keys = table["key"].combine_chunks()
        group = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        order = np.argsort(group, kind="stable")
        before = np.cumsum(everyone) - everyone
        moves = log.merged_into(own[order], group[order], before[order])
        firsts = order[np.flatnonzero(np.diff(group[order], prepend=-1))]
        yield _made(keys.take(pa.array(firsts)), moves, shared=pa.nulls(len(firsts), pa.int64()))
        whole = log.between(np.array([0]), np.array([len(log.moves)]))
        yield _made(pa.nulls(1, keys.type), whole, shared=pa.array([len(log.moves)], pa.int64()))

    shared = F.coalesce(F.col(to_all), F.lit(False)).alias("to_all")
    ranged = events.select(F.col(key).alias("key"), shared, what_happened(trigger, facts).alias("happened"), F.col(ts).alias("ts"), F.col(tiebreak).alias("id"))
    ranged = ranged.repartitionByRange("ts", "id").sortWithinPartitions("ts", "id").drop("ts", "id")
    arrow = to_arrow_schema(ranged.schema)
    shared_root(events.sparkSession)  # where checkpoints go
    parts = ranged.mapInArrow(compose, schema).checkpoint()

    ranges = parts.where("shared IS NOT NULL").orderBy("place").collect()  # one row for each task
    places = np.array([r.place for r in ranges], int)
    log = SharedLog(Moves(np.array([r.next for r in ranges], np.int32).reshape(-1, n), np.array([r["count"] for r in ranges], np.int64).reshape(-1, n)))
    total = sum(r.shared for r in ranges)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(1)
            group = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            place, after, count = (lists.flatten().field(i) for i in range(3))
            own = Moves(after.flatten().to_numpy().reshape(-1, n), count.flatten().to_numpy().reshape(-1, n))
            moves = log.merged_into(own, group, np.searchsorted(places, place.to_numpy()), width=1)
            accepted = moves.count[:, start]
            arrays = [batch.column(0), pa.array(moves.after[:, start]), pa.array(accepted), pa.array(total - accepted)]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "state", "accepted", "refused"])

    histories = parts.where("shared IS NULL").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "next", "count"))).alias("parts"))
    ended = histories.mapInArrow(finish, StructType([of_key, *StructType.fromDDL("state int, accepted bigint, refused bigint").fields]))
    return ended.select(F.col("key").alias(key), _name(machine, F.col("state")).alias("state"), "accepted", "refused")


def with_open_triggers(states: DataFrame, machine: Machine, state: str = "state") -> DataFrame:
    """Add ``triggers``: those that have a rule for the row's state, whatever its guards, in the
    order in which triggers are declared."""
    rows = [(s, machine.open_triggers(s)) for s in machine.states]
    open_ones = states.sparkSession.createDataFrame(rows, "of_state string, triggers array<string>")
    return states.join(open_ones, states[state] == open_ones["of_state"], "left").drop("of_state")


def walk_cycle(
    events: DataFrame,
    name: str,
    states: Sequence[str],
    unless: str | None = None,
    key: str = "po_id",
    trigger: str = "trigger",
    facts: str = "facts",
) -> DataFrame:
    """Each entity's place in a repeating cycle of ``states``, in which the trigger ``name`` always
    leads to the next one unless the event's facts hold ``unless``. ``moves`` counts the steps
    and ``laps`` the returns to the first state. Every step is alike, so counting them replaces a
    replay, and the order of events does not matter."""
    moved = F.col(trigger) == F.lit(name)
    if unless is not None:
        moved &= ~F.coalesce(F.array_contains(facts, F.lit(unless)), F.lit(False))
    moves = events.groupBy(key).agg(F.count(F.when(moved, 1)).alias("moves"))
    place = (F.col("moves") % len(states) + 1).cast("int")
    return moves.select(
        key,
        F.element_at(F.array(*[F.lit(s) for s in states]), place).alias("state"),
        "moves",
        F.floor(F.col("moves") / len(states)).cast("long").alias("laps"),
    )


def state_history(
    events: DataFrame,
    machine: Machine,
    passes: Sequence[tuple[str, str, Sequence[str]]] = (),
    key: str = "po_id",
    ts: str = "ts",
    tiebreak: str = "event_id",
    trigger: str = "trigger",
    facts: str = "facts",
    block: str = "day",
) -> DataFrame:
    """Every state that each entity entered: ``step`` from 1, ``state``, the event that entered it,
    ``entered_at`` and ``left_at``. Events that change nothing add no row.

    ``passes`` (trigger, source, states) take an entity through several states with one event,
    where the machine has no rule for that trigger and source. The state at the start of each
    day comes from composing the days before it; the days are then replayed in parallel.
    """
    passes = [p for p in passes if not any(r.trigger == p[0] and r.source in (p[1], "*") for r in machine.rules)]
    names = list(dict.fromkeys([*machine.states, *[s for _, source, path in passes for s in (source, *path)]]))
    extra = tuple(Rule(10**9 + i, name, source, path[-1], (), ()) for i, (name, source, path) in enumerate(passes))
    machine = Machine(machine.rules + extra, tuple(names), machine.initial)
    stepped = with_steps(events, machine, trigger, facts).withColumn("block_", F.date_trunc(block, F.col(ts)))
    item = F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("id"), "fn", F.col(trigger).alias("trigger"))
    days = stepped.groupBy(F.col(key).alias("key_"), "block_").agg(F.array_sort(F.collect_list(item)).alias("items"))

    of_block, of_ts, of_id = (stepped.schema[c].dataType.simpleString() for c in ("block_", ts, tiebreak))
    start = F.lit(machine.index(machine.initial))

    def scan(items: Column, first: Column, made: str, emit) -> Column:
        """Follow the states through ``items`` and collect what ``emit(item, state)`` gives."""
        return F.aggregate(
            items,
            F.struct(first.alias("state"), F.array().cast(f"array<{made}>").alias("out")),
            lambda acc, x: F.struct(
                F.element_at(x["fn"]["next"], acc["state"] + 1).alias("state"),
                F.concat(acc["out"], emit(x, acc["state"])).alias("out"),
            ),
            lambda acc: acc["out"],
        )

    folded = days.select("key_", F.struct("block_", _fold(F.col("items"), len(names)).alias("fn")).alias("day"))
    ordered = folded.groupBy("key_").agg(F.array_sort(F.collect_list("day")).alias("days"))
    starts = scan(F.col("days"), start, f"struct<block:{of_block},start:int>", lambda x, s: F.array(F.struct(x["block_"].alias("block"), s.alias("start"))))
    starts = ordered.select(F.col("key_").alias("of_key"), F.inline(starts))

    def entered(x: Column, state: Column) -> Column:
        after = F.element_at(x["fn"]["next"], state + 1)
        path = F.when(after != state, F.array(after)).otherwise(F.array().cast("array<int>"))
        for name, source, through in passes:
            here = F.coalesce(x["trigger"] == F.lit(name), F.lit(False)) & (state == machine.index(source))
            path = F.when(here, F.array(*[F.lit(machine.index(s)) for s in through])).otherwise(path)
        return F.transform(path, lambda s: F.struct(x["ts"].alias("entered_at"), x["id"].alias("id"), s.alias("state")))

    same_day = F.col("key_").eqNullSafe(F.col("of_key")) & F.col("block_").eqNullSafe(F.col("block"))
    entries = scan(F.col("items"), F.col("start"), f"struct<entered_at:{of_ts},id:{of_id},state:int>", entered)
    later = days.join(starts, same_day).select("key_", F.lit(1).alias("later"), "block_", F.posexplode(entries).alias("at", "entry"))
    later = later.select("key_", "later", "block_", "at", "entry.*")
    first = events.select(F.col(key).alias("key_")).distinct().select(
        "key_", F.lit(0).alias("later"), F.lit(None).cast(of_block).alias("block_"), F.lit(0).alias("at"),
        F.lit(None).cast(of_ts).alias("entered_at"), F.lit(None).cast(of_id).alias("id"), start.alias("state"),
    )
    in_order = Window.partitionBy("key_").orderBy("later", "block_", "at")
    return first.unionByName(later).select(
        F.col("key_").alias(key),
        F.row_number().over(in_order).cast("long").alias("step"),
        F.element_at(F.array(*[F.lit(s) for s in names]), F.col("state") + 1).alias("state"),
        F.col("id").alias(tiebreak),
        "entered_at",
        F.lead("entered_at").over(in_order).alias("left_at"),
    )
