"""Queues as streams: publish continuously, subscribe, and hand each micro-batch to a
handler. The checkpoint takes the place of message acknowledgements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators.messages import decode_messages, to_messages
from stockplan.streaming.sinks import read_stream, run_append

# How message bodies write times: to the microsecond.
BODY_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def publish_stream(stream: DataFrame, target: str, checkpoint: str, topic: str = "sql_update", queue: str = "main") -> None:
    """Publish a stream of rows as messages, exactly once, into files partitioned by queue."""
    run_append(to_messages(stream, topic, queue), target, checkpoint, partition_by=["queue"])


def publish_notices(notices: DataFrame, target: str, checkpoint: str, module: str, queue: str = "main") -> None:
    """Publish each row of a stream as one message, exactly once. Its ``kind`` is the topic; all
    fields go into the body."""
    messages = notices.select(
        F.lit(queue).alias("queue"),
        F.col("kind").alias("topic"),
        F.lit(module).alias("module"),
        F.col("ts"),
        F.to_json(F.struct("*"), BODY_OPTIONS).alias("body"),
    )
    run_append(messages, target, checkpoint, partition_by=["queue"])


def subscribe(spark: SparkSession, source: str, queue: str = "main") -> DataFrame:
    """A queue's messages as a stream, with their bodies decoded."""
    return decode_messages(read_stream(spark, source).where(F.col("queue") == F.lit(queue)))


def consume(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler(batch, batch_id)`` on every micro-batch available now. A batch is
    handed over again after a failure, so handlers should write idempotently (keyed by
    ``batch_id``)."""
    (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
