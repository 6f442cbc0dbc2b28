"""Message queue data flow as tables: publish, decode, route and keep the latest status."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions import encode_text, is_json_object
from stockplan.operators.tables import greatest_rows

# Top-level fields read from a message body.
BODY_SCHEMA = "message string, `table` string, source string, as_of string, `rows` long"


def to_messages(df: DataFrame, topic: str = "sql_update", queue: str = "main") -> DataFrame:
    """Rows as messages: topic and queue defaulted where null, body encoded as a JSON value
    (quoted text, or the literal ``null``)."""
    return df.select(
        "seq",
        F.coalesce(F.col("queue"), F.lit(queue)).alias("queue"),
        F.coalesce(F.col("topic"), F.lit(topic)).alias("topic"),
        "module",
        "ts",
        encode_text(F.col("body")).alias("body"),
    )


def decode_messages(df: DataFrame) -> DataFrame:
    """Message fields plus the body's top-level fields; ``parsed`` is true when the body is
    a valid JSON object. Null bodies and invalid JSON give null fields."""
    parsed = is_json_object(F.col("body"))
    fields = F.from_json(F.col("body"), BODY_SCHEMA)
    return df.select(
        "seq",
        "msg_id",
        "ts",
        "module",
        "topic",
        F.when(parsed, fields["message"]).alias("message"),
        F.when(parsed, fields["table"]).alias("table_name"),
        F.when(parsed, fields["source"]).alias("source"),
        F.when(parsed, fields["as_of"]).alias("as_of"),
        F.when(parsed, fields["rows"]).alias("rows"),
        parsed.alias("parsed"),
    )


def route_events(spark: SparkSession, messages: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Deliver each message to every subscriber of its topic (exact, case-sensitive); null or
    unsubscribed topics go nowhere, redeliveries are delivered again. The planner knows the
    size of the subscription list ``(subscriber, topic)`` and ships it to every task if it is
    small. Works on batch and streaming messages alike."""
    side = spark.createDataFrame(list(pairs), "subscriber string, topic string")
    return messages.where(F.col("topic").isNotNull()).join(side, "topic").select(
        "subscriber", "seq", "topic", "module", "body"
    )


def latest_status(messages: DataFrame, key: str = "module") -> DataFrame:
    """Per key, the message with the greatest ts (ties: greatest seq), whatever its topic. On a
    stream, the best message so far is the state of an aggregate."""
    if not messages.isStreaming:
        return greatest_rows(messages, key, F.col("ts"), [F.col("seq").desc()]).select(key, "seq", "ts", "topic", "body")
    best = F.max_by(F.struct("seq", "ts", "topic", "body"), F.struct("ts", "seq"))
    return messages.groupBy(key).agg(best.alias("_m")).select(key, "_m.*")


def publish(df: DataFrame, target: str, topic: str = "sql_update", queue: str = "main") -> None:
    """Publish rows as messages into files partitioned by queue. A rerun replaces the whole
    folder, so nothing is published twice and no queue outlives its messages."""
    to_messages(df, topic, queue).write.mode("overwrite").partitionBy("queue").parquet(target)


def announce(spark: SparkSession, target: str, table: str, source: str, as_of: dt.date | None, rows: int, queue: str = "main") -> None:
    """Tell subscribers that ``table`` holds new data: one ``data_update`` message, which takes the
    place of what is published at ``target``."""
    body = {"message": "new data", "table": table, "source": source, "as_of": as_of and as_of.isoformat(), "rows": rows}
    fields = [F.lit(value).alias(name) for name, value in body.items()]
    message = spark.range(1).select(
        F.col("id").alias("seq"),
        F.lit(f"{table}-{as_of}").alias("msg_id"),
        F.current_timestamp().cast("timestamp_ntz").alias("ts"),
        F.lit(source).alias("module"),
        F.lit(queue).alias("queue"),
        F.lit("data_update").alias("topic"),
        F.to_json(F.struct(*fields)).alias("body"),
    )
    message.write.mode("overwrite").partitionBy("queue").parquet(target)
