"""Streams equal their batch counterparts, also when the input arrives in several runs
with the query stopped and restarted from its checkpoint in between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockplan.operators import messages, sales
from stockplan.operators import states as st
from stockplan.plans import params as P
from stockplan.sources.tables import read_table
from stockplan.streaming import sinks
from stockplan.streaming.states import track_states


def _split_into_files(spark, df, folder, n):
    """Write ``df`` as ``n`` Parquet folders, one per value of ``_slice``."""
    for i in range(n):
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _stage(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, name, f), os.path.join(dst, f"{name}-{f}"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("batches_a_table", [1, 2, 16])
def test_daily_units_survive_restart(spark, data_root, scratch, monkeypatch, batches_a_table):
    monkeypatch.setattr(sinks, "BATCHES_A_TABLE", batches_a_table)
    listings = read_table(spark, f"{data_root}/sf0.01", "listing_days")
    src, live = os.path.join(scratch, "slices"), os.path.join(scratch, "live")
    _split_into_files(spark, listings.withColumn("_slice", F.abs(F.hash("sku", "date", "loaded_at")) % 4), src, 4)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for names in (["part0", "part1"], ["part2"], [], ["part3"]):
        _stage(src, live, names)
        stream = sinks.read_stream(spark, live, max_files_per_trigger=1)
        sinks.run_changes(sales.unit_totals(stream, ["sku", "date"]), out, cp, ["sku", "date"])
    got = sinks.read_changes(spark, out, ["sku", "date"], "sku string, date date, units long")
    assert _rows(got) == _rows(sales.unit_totals(listings, ["sku", "date"]))
    read = {f.split("/out/")[1].split("/part-")[0] for f in got.inputFiles()}
    assert len(read) <= max(batches_a_table, 4 if batches_a_table > 4 else 1)


def test_routing_and_latest_status_survive_restart(spark, data_root, scratch):
    msgs = read_table(spark, f"{data_root}/odd", "queue_messages")
    src, live = os.path.join(scratch, "slices"), os.path.join(scratch, "live")
    _split_into_files(spark, msgs.withColumn("_slice", F.col("seq") % 3), src, 3)
    routed_out, routed_cp = os.path.join(scratch, "routed"), os.path.join(scratch, "routed_cp")
    latest_out, latest_cp = os.path.join(scratch, "latest"), os.path.join(scratch, "latest_cp")
    for names in (["part0"], ["part1", "part2"], []):
        _stage(src, live, names)
        sinks.run_append(messages.route_events(spark, sinks.read_stream(spark, live), P.SUBSCRIPTIONS), routed_out, routed_cp)
        sinks.run_changes(messages.latest_status(sinks.read_stream(spark, live)), latest_out, latest_cp, ["module"])
    assert _rows(spark.read.parquet(routed_out)) == _rows(messages.route_events(spark, msgs, P.SUBSCRIPTIONS))
    latest = sinks.read_changes(spark, latest_out, ["module"], "module string, seq long, ts timestamp_ntz, topic string, body string")
    assert _rows(latest) == _rows(messages.latest_status(msgs))


def test_po_states_stream_in_order_equals_replay(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    events = read_table(spark, folder, "po_events")
    machine = st.compile_rules(read_table(spark, folder, "po_transitions"), "draft")
    # slices follow ts order, so each run only adds later events
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    middle = events.select(F.percentile_approx(micros, 0.5).alias("m")).collect()[0].m
    ordered = events.withColumn("_slice", F.when(micros < F.lit(middle), 0).otherwise(1))
    src, live = os.path.join(scratch, "slices"), os.path.join(scratch, "live")
    _split_into_files(spark, ordered, src, 2)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for names in (["part0"], ["part1"]):
        _stage(src, live, names)
        sinks.run_changes(track_states(sinks.read_stream(spark, live), machine), out, cp, ["po_id"])
    got = sinks.read_changes(spark, out, ["po_id"], "po_id long, state string, events long, invalid long, last_ts timestamp_ntz")
    assert _rows(got) == _rows(st.replay_states(events, machine))
