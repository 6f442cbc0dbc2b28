"""Drop lines that many documents share from all of them but the last.

What is known of lines is kept on shared storage in runs: tables sorted by the hash of a line,
with the number of documents that hold it and the greatest of their ids. Each batch of documents
adds runs at level 0. As soon as a level has ``FANOUT`` runs, they are merged into one run of the
next level, so a batch never rewrites all that came before and few runs are left to read. A small
table of contents names the runs that count. A run that was merged stays on storage, unnamed, and
can be deleted once no job reads it.

Each batch loses its lines by a merge join with the runs: a line stays unless the runs know it
from enough documents, a later one among them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.tables import stored

FANOUT = 4
LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
_CONTENTS = "version int, level int, run string"
_SPACES = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def add_documents(
    docs: DataFrame, folder: str, runs: int = 1, least_chars: int = LEAST_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Count the lines of new documents in ``folder``, which is created if need be.

    Lines are compared without white space at their ends and without the case of A to Z. Those
    below ``least_chars`` characters are not counted. A large batch can be dealt into several
    ``runs``. A line counts once for each row; null ids come before all others. An empty table
    adds nothing. Only one job at a time may add to a folder.
    """
    keys = F.array_distinct(_keys(F.split(_plain(text_col), "\n"), least_chars))
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.pmod(F.xxhash64(id_col), F.lit(runs)).cast("int").alias("part"),
        F.explode(keys).alias("key"),
    )
    counted = lines.groupBy("part", *_hashes("key")).agg(F.count("*").alias("documents"), F.max("id").alias("last"))
    spark, name = docs.sparkSession, uuid.uuid4().hex
    path = f"{folder}/runs/{name}"
    counted.sortWithinPartitions("part", "high", "low").write.partitionBy("part").parquet(path)
    parts = spark.read.schema("part int").parquet(path).distinct().collect()
    version, live = _contents(spark, folder)
    live += [(0, f"{name}/part={r.part}") for r in parts]
    for level in range(len(live)):
        full = [run for at, run in live if at == level]
        if len(full) >= FANOUT:
            merged = uuid.uuid4().hex
            _merged(spark, folder, full).sortWithinPartitions("high", "low").write.parquet(f"{folder}/runs/{merged}")
            live = [(at, run) for at, run in live if at != level] + [(level + 1, merged)]
    rows = spark.createDataFrame([(version + 1, *run) for run in live], _CONTENTS)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/contents")


def drop_repeated_lines(
    docs: DataFrame,
    folder: str,
    least_documents: int = LEAST_DOCUMENTS,
    least_chars: int = LEAST_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_lines``, ``n_dropped`` and the ``text`` that is left.

    ``docs`` must have been added to ``folder``, with the same ``least_chars``. A line known from
    ``least_documents`` documents stays only where the greatest of their ids stands, there as
    often as it occurs. Null and empty texts are one empty line. Repeated rows are treated alike.
    Other columns are left out. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), F.split(text, "\n").alias("lines"))
    dropped = _dropped(docs, folder, least_documents, least_chars, id_col, text_col)
    if dropped is None:
        found = rows.withColumn("places", F.array().cast("array<int>"))
    else:
        same = rows["id"].eqNullSafe(dropped["id"]) & (rows["content"] == dropped["content"])
        found = rows.join(dropped, same, "left").select(
            rows["id"], "lines", F.coalesce("places", F.array().cast("array<int>")).alias("places")
        )
    # What stands between two dropped lines is copied as a whole.
    before = lambda i: F.when(i == 0, F.lit(-1)).otherwise(F.get("places", i - 1))
    kept = F.transform(
        F.array_append("places", F.size("lines")), lambda at, i: F.slice("lines", before(i) + 2, at - before(i) - 1)
    )
    return found.select(
        F.col("id").alias(id_col),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("places").cast("long").alias("n_dropped"),
        F.array_join(F.flatten(kept), "\n").alias("text"),
    )


def _dropped(docs: DataFrame, folder: str, least_documents: int, least_chars: int, id_col: str, text_col: str) -> DataFrame | None:
    """The ``places`` of the lines that each document loses, by ``id`` and ``content``."""
    _, live = _contents(docs.sparkSession, folder)
    if not live:
        return None
    known = _merged(docs.sparkSession, folder, [run for _, run in live]).where(F.col("documents") >= least_documents)
    known = stored(known.select("high", "low", "last"), "repeated-lines")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("content"),
        F.posexplode(_keys(F.split(_plain(text_col), "\n"))).alias("place", "key"),
    ).where(F.char_length("key") >= least_chars)
    hashed = lines.select("id", "content", "place", *_hashes("key"))
    hits = hashed.join(known, ["high", "low"]).where(~F.col("id").eqNullSafe(F.col("last")))
    return hits.groupBy("id", "content").agg(F.array_sort(F.collect_set("place")).alias("places"))


def _plain(text_col: str) -> Column:
    """A text with A to Z in lower case; a null text as ''."""
    return F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), _UPPER, _LOWER)


def _keys(lines: Column, least_chars: int = 0) -> Column:
    """What lines are compared by, without those below ``least_chars`` characters."""
    keys = F.transform(lines, lambda line: F.btrim(line, F.lit(_SPACES)))
    return F.filter(keys, lambda key: F.char_length(key) >= least_chars) if least_chars else keys


def _hashes(key: str) -> list[Column]:
    """128 bits, so that no two lines of even the largest corpus are taken for one."""
    return [F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")]


def _merged(spark: SparkSession, folder: str, runs: list[str]) -> DataFrame:
    tables = [spark.read.parquet(f"{folder}/runs/{run}") for run in runs]
    rows = reduce(DataFrame.unionByName, tables)
    return rows.groupBy("high", "low").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))


def _contents(spark: SparkSession, folder: str) -> tuple[int, list[tuple[int, str]]]:
    """The newest version of the table of contents: its number, and the level and name of each run."""
    try:
        rows = spark.read.schema(_CONTENTS).parquet(f"{folder}/contents")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0, []
        raise
    newest = rows.agg(F.max("version")).first()[0] or 0
    return newest, [(r.level, r.run) for r in rows.where(F.col("version") == newest).collect()]
