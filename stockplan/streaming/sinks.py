"""Stream sources and exactly-once sinks.

Append streams go to Spark's file sink, whose commit log makes every micro-batch appear
once even after a restart. Stateful streams run in update mode and write each batch's
changed keys to ``<target>/changes/batch=<id>`` through ``foreachBatch``; a replayed batch
rewrites the same folder, so the log is idempotent. After every ``BATCHES_A_TABLE`` batches the
current table is written whole, as ``<target>/tables/upto=<id>``. Reading takes the last table and
the changes after it, never the whole log; what came before may be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Changes are read back from at most so many batches.
BATCHES_A_TABLE = 16


def _folder(spark: SparkSession, path: str):
    """A path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_dir(spark: SparkSession, path: str) -> bool:
    hpath, fs = _folder(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def _written(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the folders ``<path>/<name>=<number>`` that were written to the end."""
    hpath, fs = _folder(spark, path)
    found = [s.getPath().toString() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    done = [p for p in found if fs.exists(_folder(spark, f"{p}/_SUCCESS")[0])]
    return sorted(int(p.rsplit("=", 1)[1]) for p in done)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, as a stream; the schema is taken from the
    files' footers. A single file is watched in its folder through a file-name filter."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(folder)


def run_append(stream: DataFrame, target: str, checkpoint: str, partition_by: Sequence[str] = ()) -> None:
    """Run an append stream over everything available into Parquet files at ``target``."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_changes(stream: DataFrame, target: str, checkpoint: str, keys: Sequence[str]) -> None:
    """Run a stateful stream over everything available, logging each batch's changed rows, one per
    value of ``keys``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/changes/batch={batch_id}")
        spark = batch.sparkSession
        last = max(_written(spark, f"{target}/tables"), default=-1)
        if batch_id - last >= BATCHES_A_TABLE:
            table = read_changes(spark, target, keys, batch.schema)
            table.write.mode("overwrite").parquet(f"{target}/tables/upto={batch_id}")

    (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_changes(spark: SparkSession, target: str, keys: Sequence[str], schema: str | StructType) -> DataFrame:
    """The current table of a change log: per key, the row from the newest batch."""
    last = max(_written(spark, f"{target}/tables"), default=-1)
    newer = [i for i in _written(spark, f"{target}/changes") if i > last]
    reader = spark.read.schema(schema)
    parts = [reader.parquet(f"{target}/changes/batch={i}").withColumn("batch_", F.lit(i)) for i in newer]
    if last >= 0:
        parts.append(reader.parquet(f"{target}/tables/upto={last}").withColumn("batch_", F.lit(last)))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, parts)
    if len(parts) == 1:
        return rows.drop("batch_")
    newest = rows.groupBy(*[F.col(k).alias(f"{k}_") for k in keys]).agg(F.max("batch_").alias("newest_"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    return rows.join(newest, reduce(Column.__and__, same, F.col("batch_") == F.col("newest_")), "left_semi").drop("batch_")
