"""Daily delivery archives: pick the newest drop and expand zips into members.

Archives arrive as rows ``(path, modification_time, length, content)``, as Spark's
``binaryFile`` source lists a folder. Expansion runs on executors with ``mapInPandas``,
one archive at a time, so parallelism is per archive and no archive passes through the
driver.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions import snapshot_date

MEMBER_SCHEMA = "path string, member string, is_dir boolean, size long, content binary"


def list_drops(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Archives in a folder as ``(path, modification_time, length, content)``. Content is read
    lazily: selecting only names and times reads no file bodies."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def latest_drop(archives: DataFrame) -> DataFrame:
    """The one archive with the greatest modification time (ties: greatest path), with the
    snapshot date read from its file name. Name order does not matter: an old archive
    re-sent later wins. Planned as a top-1, so only one row per task is kept."""
    return (
        archives.select("path", "modification_time")
        .orderBy(F.col("modification_time").desc(), F.col("path").desc())
        .limit(1)
        .withColumn("snapshot_date", snapshot_date(F.col("path")))
    )


# Members are handed back in frames of at most this many content bytes, so a large
# archive never sits in memory as one frame.
CHUNK_BYTES = 64 << 20


def _expand(encoding: str, chunk_bytes: int = CHUNK_BYTES, keep_errors: bool = False):
    columns = ["path", "member", "is_dir", "size", "content"]

    def expand_or_tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for i in range(len(pdf)):
                try:
                    for members in expand(iter([pdf.iloc[i : i + 1]])):
                        yield members.assign(error=None)
                except Exception as error:  # whatever is wrong with an archive, the others go on
                    yield pd.DataFrame([(pdf["path"].iloc[i], None, None, None, None, repr(error))], columns=[*columns, "error"])

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows, held = [], 0
                with zipfile.ZipFile(io.BytesIO(content), metadata_encoding=encoding) as zf:
                    for info in zf.infolist():
                        is_dir = info.filename.endswith("/")
                        data = None if is_dir else zf.read(info)
                        rows.append((path, info.filename, is_dir, info.file_size, data))
                        held += len(data or b"")
                        if held >= chunk_bytes:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    return expand_or_tell if keep_errors else expand


def extract_archives(
    archives: DataFrame,
    encoding: str = "gbk",
    partitions: int | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    keep_errors: bool = False,
) -> DataFrame:
    """One row per entry of each zip: ``path, snapshot_date, member, is_dir, size, content``.

    Entry names without the UTF-8 flag are decoded with ``encoding`` (GBK by default);
    ``is_dir`` is true exactly when the name ends with ``/`` (an empty file is not a folder);
    folders carry no content. ``partitions`` spreads archives over that many tasks first;
    members leave each task in frames of about ``chunk_bytes`` of content. An unreadable archive
    fails the job; with ``keep_errors`` it gives a row without member that names the ``error``.
    """
    src = archives.select("path", "content")
    if partitions:
        src = src.repartition(partitions, "path")
    schema = f"{MEMBER_SCHEMA}, error string" if keep_errors else MEMBER_SCHEMA
    members = src.mapInPandas(_expand(encoding, chunk_bytes, keep_errors), schema)
    return members.select("path", snapshot_date(F.col("path")).alias("snapshot_date"), *members.columns[1:])
