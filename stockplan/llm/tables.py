"""Shared steps of the text operators: Arrow-batched work on texts and stored tables."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from stockplan.session import work_path

# Texts handed to a function at once; a bound on what one call holds in memory.
TEXTS_PER_CALL = 500
# How many rows Spark reads from a table and sends to a function at once. Its defaults suit short
# rows: thousands of texts or sets of n-grams take some 100 MB in each task, several times over.
ROWS_AT_ONCE = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
# Ids that may be sent to every task, some 16 bytes each.
MOST_SENT = 4_000_000
# Where the tables stored in this run lie.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """What runs meanwhile reads and sends at most ``TEXTS_PER_CALL`` rows at once. The session's
    own settings hold again afterwards."""
    before = {key: spark.conf.get(key, None) for key in ROWS_AT_ONCE}
    try:
        for key in ROWS_AT_ONCE:
            if not 0 < int(spark.conf.get(key)) <= TEXTS_PER_CALL:
                spark.conf.set(key, TEXTS_PER_CALL)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back. The lineage ends
    there, so losing an executor later never repeats the work before it."""
    path = new_folder(df, name)
    with few_rows_at_once(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def delete_stored(table: DataFrame) -> None:
    """Remove what ``stored`` wrote for ``table`` in this run, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sent_if_few(rows: DataFrame) -> DataFrame:
    """Stored rows of one or two ids, to be sent to every task if they are few. Else they stay as
    they are, and what they are joined with is shuffled."""
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def new_folder(df: DataFrame, name: str) -> str:
    """A path on shared storage that no other run uses."""
    return work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``TEXTS_PER_CALL`` at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_PER_CALL):
            yield batch.slice(at, TEXTS_PER_CALL)


def release_memory() -> None:
    """Return memory that is free in this process to the system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def giving_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, the work of a task, which then gives back the memory it took. Spark keeps a task's
    process for later tasks, and what it holds meanwhile is missing elsewhere."""

    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return task


def map_texts(
    docs: DataFrame,
    setup: Callable[[], Callable[..., Sequence]],
    columns: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_id: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: its id and the ``columns`` (a DDL list) that a function
    makes of its text.

    ``setup()`` runs once per task and returns the function. It takes a list of texts (null
    texts as '') and, if ``with_id``, the list of ids as text, and returns one sequence per
    column. Other columns of ``docs`` are left out, so their names cannot clash. If the id is a
    struct that holds the text, name it as ``id.text``, so that it is sent to the tasks once.
    """
    made = StructType.fromDDL(columns)
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *made.fields])
    arrow = to_arrow_schema(schema)

    kind = docs.schema[id_col].dataType
    holder, _, field = text_col.rpartition(".")
    within = holder == id_col and isinstance(kind, StructType) and field in kind.names and kind[field].dataType == StringType()
    place = kind.names.index(field) if within else None

    @giving_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = setup()
        for part in sliced(batches):
            given = part.columns[1:]
            if within:
                given.insert(0, pc.fill_null(pc.struct_field(part.column(0), [place]), ""))
            out = function(*(column.to_pylist() for column in given))
            arrays = [pa.array(x, type=f.type) for x, f in zip(out, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], schema=arrow)

    text = [] if within else [F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text_")]
    key = [F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key_")] if with_id else []
    return docs.select(F.col(id_col), *text, *key).mapInArrow(run, schema)
