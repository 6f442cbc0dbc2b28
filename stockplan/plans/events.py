"""Messaging and lifecycle jobs, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import messages, sales
from stockplan.operators import states as st
from stockplan.plans import params as P
from stockplan.session import job_path
from stockplan.sources.tables import read_table, table_path
from stockplan.streaming import sinks
from stockplan.streaming.messages import BODY_OPTIONS, publish_notices, subscribe
from stockplan.streaming.states import state_notices, track_states, track_strictly


def _stream_dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Output and checkpoint folders of one stream over one source."""
    base = job_path(spark, "streams", name, source)
    return f"{base}/out", f"{base}/checkpoint"


def message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Rows published as JSON messages into files partitioned by queue; a rerun replaces
    the queues it publishes to. Read back from the published folder."""
    target = job_path(spark, "queues", "published", folder)
    messages.publish(read_table(spark, folder, "queue_messages"), target, P.DEFAULT_TOPIC, P.DEFAULT_QUEUE)
    return spark.read.parquet(target).select("seq", "queue", "topic", "module", "ts", "body")


def event_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Each message delivered to every subscriber of its topic."""
    return messages.route_events(spark, read_table(spark, folder, "queue_messages"), P.SUBSCRIPTIONS)


def module_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """The last message of each sending module."""
    return messages.latest_status(read_table(spark, folder, "queue_messages"), "module")


def po_machine(spark: SparkSession, folder: str) -> st.Machine:
    return st.compile_rules(read_table(spark, folder, "po_transitions"), P.PO_INITIAL_STATE)


def po_state_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase order's state after replaying its events through the rules."""
    return st.replay_states(read_table(spark, folder, "po_events"), po_machine(spark, folder))


def po_open_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """What can be done next with each purchase order: the triggers that its state accepts."""
    machine = po_machine(spark, folder)
    states = st.replay_states(read_table(spark, folder, "po_events"), machine)
    return st.with_open_triggers(states.select("po_id", "state"), machine)


def message_subscribe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The main queue consumed as a stream with bodies decoded; checkpointed, so a restart
    resumes without loss or repeats. Read back from the sink."""
    source = table_path(folder, "queue_messages")
    out, checkpoint = _stream_dirs(spark, "subscribe_main", source)
    sinks.run_append(subscribe(spark, source, P.DEFAULT_QUEUE), out, checkpoint)
    return spark.read.parquet(out)


def event_routing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Messages routed to topic subscribers continuously; checkpointed, read back from the sink."""
    source = table_path(folder, "queue_messages")
    out, checkpoint = _stream_dirs(spark, "routing", source)
    routed = messages.route_events(spark, sinks.read_stream(spark, source), P.SUBSCRIPTIONS)
    sinks.run_append(routed, out, checkpoint)
    return spark.read.parquet(out)


def module_latest_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each module's last message kept current as messages stream in (one state row per module)."""
    source = table_path(folder, "queue_messages")
    out, checkpoint = _stream_dirs(spark, "latest_status", source)
    sinks.run_changes(messages.latest_status(sinks.read_stream(spark, source), "module"), out, checkpoint, ["module"])
    return sinks.read_changes(
        spark, out, ["module"], "module string, seq long, ts timestamp_ntz, topic string, body string"
    )


def daily_units_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Units per SKU and day kept up to date as listing rows stream in, late loads included."""
    source = table_path(folder, "listing_days")
    out, checkpoint = _stream_dirs(spark, "daily_units", source)
    totals = sales.unit_totals(sinks.read_stream(spark, source), ["sku", "date"])
    sinks.run_changes(totals, out, checkpoint, ["sku", "date"])
    return sinks.read_changes(spark, out, ["sku", "date"], "sku string, date date, units long")


def po_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-order states tracked incrementally as events stream in."""
    source = table_path(folder, "po_events")
    out, checkpoint = _stream_dirs(spark, "po_states", source)
    tracked = track_states(sinks.read_stream(spark, source), po_machine(spark, folder))
    sinks.run_changes(tracked, out, checkpoint, ["po_id"])
    return sinks.read_changes(
        spark, out, ["po_id"], "po_id long, state string, events long, invalid long, last_ts timestamp_ntz"
    )


def po_strict_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-order states from a stream in which an invalid trigger halts its order."""
    source = table_path(folder, "po_events")
    out, checkpoint = _stream_dirs(spark, "po_strict", source)
    sinks.run_changes(track_strictly(sinks.read_stream(spark, source), po_machine(spark, folder)), out, checkpoint, ["po_id"])
    return sinks.read_changes(
        spark, out, ["po_id"], "po_id long, state string, applied long, halted_by long, halted_trigger string"
    )


def po_state_notices(spark: SparkSession, folder: str) -> DataFrame:
    """A message each time a purchase order leaves a state and enters one, published from the
    stream of events. Read back from the queue."""
    source = table_path(folder, "po_events")
    out, checkpoint = _stream_dirs(spark, "po_notices", source)
    notices = state_notices(sinks.read_stream(spark, source), po_machine(spark, folder))
    publish_notices(notices, out, checkpoint, "po_states", P.DEFAULT_QUEUE)
    body = F.from_json("body", notices.schema, BODY_OPTIONS).alias("notice")
    published = spark.read.schema("body string, queue string").parquet(out)
    return published.where(F.col("queue") == P.DEFAULT_QUEUE).select(body).select("notice.*")


def po_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state each purchase order went through, with when it was entered and left."""
    return st.state_history(read_table(spark, folder, "po_events"), po_machine(spark, folder), P.PO_PASSES)


# Reference SQL (DuckDB).

_SUBS = ", ".join(f"('{s}', '{t}')" for s, t in P.SUBSCRIPTIONS)
EVENT_ROUTING_SQL = f"""
WITH subs(subscriber, topic) AS (VALUES {_SUBS})
SELECT s.subscriber, m.seq, m.topic, m.module, m.body
FROM queue_messages m JOIN subs s ON s.topic = m.topic
"""

MODULE_LATEST_STATUS_SQL = """
SELECT module, seq, ts, topic, body FROM (
  SELECT *, row_number() OVER (PARTITION BY module ORDER BY ts DESC, seq DESC) AS rn FROM queue_messages)
WHERE rn = 1
"""

MESSAGE_SUBSCRIBE_STREAM_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_body FROM queue_messages
  WHERE queue = '{P.DEFAULT_QUEUE}'),
o AS (
  SELECT *, CASE WHEN json_type(valid_body) = 'OBJECT' THEN valid_body END AS obj FROM m)
SELECT seq, msg_id, ts, module, topic,
       json_extract_string(obj, '$.message') AS message,
       json_extract_string(obj, '$.table') AS table_name,
       json_extract_string(obj, '$.source') AS source,
       json_extract_string(obj, '$.as_of') AS as_of,
       CASE WHEN json_type(obj, '$.rows') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.rows') AS BIGINT) END
         AS rows,
       obj IS NOT NULL AS parsed
FROM o
"""
