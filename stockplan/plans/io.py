"""Delivery jobs: newest drop, archive expansion, workbook decoding and stock loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions import snapshot_date
from stockplan.operators import stock as stock_ops
from stockplan.operators.tables import greatest_rows
from stockplan.session import job_path
from stockplan.sources import archives, workbooks
from stockplan.sources.tables import read_table
from stockplan.sources.writers import write_partitions, write_table

MEMBER_COLUMNS = ("path", "snapshot_date", "member", "is_dir", "size", "content")


def latest_drop_pick(spark: SparkSession, folder: str) -> DataFrame:
    """The newest delivery archive by modification time, with its snapshot date."""
    return archives.latest_drop(read_table(spark, folder, "drop_archives"))


def drop_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive expanded into members, stored by snapshot date in place of the last run's,
    and read back."""
    target = job_path(spark, "drops", "members", folder)
    members = archives.extract_archives(read_table(spark, folder, "drop_archives"), "gbk")
    members.write.mode("overwrite").partitionBy("snapshot_date").parquet(target)
    return spark.read.schema(members.schema).parquet(target).select(*MEMBER_COLUMNS)


def workbook_rows_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row of every xlsx workbook inside the delivery archives."""
    members = archives.extract_archives(read_table(spark, folder, "drop_archives"), "gbk")
    return workbooks.decode_workbooks(workbooks.workbook_members(members, (".xlsx",)))


def stock_workbook_load(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded stock workbook rows turned into the typed stock table, written and read back."""
    target = job_path(spark, "tables", "stock_workbook", folder)
    write_table(stock_ops.load_stock_workbook(read_table(spark, folder, "stock_sheet_rows")), target)
    return spark.read.parquet(target)


def drop_to_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job: newest archive → members → workbook rows → clean stock table, stored
    by snapshot date (a rerun replaces that snapshot) and read back."""
    drops = read_table(spark, folder, "drop_archives")
    pick = archives.latest_drop(drops).collect()
    target = job_path(spark, "tables", "inventory", folder)
    if not pick:
        return _empty_inventory(spark)
    path, day = pick[0]["path"], pick[0]["snapshot_date"]
    members = archives.extract_archives(drops.where(F.col("path") == F.lit(path)), "gbk")
    rows = workbooks.decode_workbooks(workbooks.workbook_members(members, (".xlsx",)))
    stock = stock_ops.load_stock_workbook(rows, path="workbook").withColumn("snapshot_date", F.lit(day).cast("date"))
    write_partitions(stock, target, ["snapshot_date"])
    return (
        spark.read.schema(stock.schema)
        .parquet(target)
        .where(F.col("snapshot_date").eqNullSafe(F.lit(day).cast("date")))
        .select("snapshot_date", *stock_ops.STOCK_TABLE_COLUMNS)
    )


def delivery_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery archive loaded into the stock history, one for each date, with what it brought.

    An archive that cannot be read is set aside with the reason and stops nothing. Of several for
    one date the newest is loaded; it takes the place of what the history held for that date."""
    drops = read_table(spark, folder, "drop_archives").select("path", "modification_time", "content")
    members = archives.extract_archives(drops, "gbk", keep_errors=True)
    listing, decoded = (job_path(spark, "drops", name, folder) for name in ("listed", "decoded"))
    write_table(members.select("path", "member", "error"), listing)
    books = workbooks.workbook_members(members, (".xlsx",))
    write_table(workbooks.decode_workbooks(books, keep_errors=True), decoded)
    rows, listed = spark.read.parquet(decoded), spark.read.parquet(listing)

    of_book = listed.where("member IS NOT NULL").select("path", F.concat("path", F.lit("!"), "member").alias("workbook"))
    of_book = of_book.where(F.col("workbook").endswith(".xlsx"))
    broken = rows.where("error IS NOT NULL").select("workbook", "error").join(of_book, "workbook")
    reasons = listed.where("error IS NOT NULL").select("path", "error").unionByName(broken.select("path", "error"))
    reasons = reasons.groupBy("path").agg(F.min("error").alias("error"))
    found = of_book.select("path").distinct().withColumn("has_book", F.lit(True))
    judged = (
        drops.select("path", "modification_time", snapshot_date(F.col("path")).alias("snapshot_date"))
        .join(reasons, "path", "left")
        .join(found, "path", "left")
    )
    reason = F.when(F.col("snapshot_date").isNull(), "no date in its name").otherwise(
        F.coalesce("error", F.when(F.col("has_book").isNull(), "no workbook"))
    )
    report = job_path(spark, "drops", "judged", folder)
    write_table(judged.select("path", "modification_time", "snapshot_date", reason.alias("reason")), report)
    judged = spark.read.parquet(report)
    write_table(judged.where("reason IS NOT NULL"), job_path(spark, "quarantine", "deliveries", folder))
    sound = judged.where("reason IS NULL")
    loaded = greatest_rows(sound, "snapshot_date", F.col("modification_time"), [F.col("path").desc()])

    stock = stock_ops.load_stock_workbook(rows.where("error IS NULL").drop("error"), path="workbook")
    stock = stock.join(of_book.select(F.col("workbook").alias("path"), F.col("path").alias("archive")), "path")
    history = stock.join(loaded.select(F.col("path").alias("archive"), "snapshot_date"), "archive").drop("archive")
    write_partitions(history, job_path(spark, "tables", "stock_history", folder), ["snapshot_date"])

    brought = stock.groupBy(F.col("archive").alias("path")).agg(
        F.count("*").alias("lines"), F.sum("storage_to_send").alias("storage_to_send")
    )
    newest = loaded.select("path", F.lit("loaded").alias("newest"))
    failed = F.col("reason").isNotNull()
    counts = [F.when(~failed, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("lines", "storage_to_send")]
    status = F.when(failed, "failed").otherwise(F.coalesce("newest", F.lit("superseded")))
    return judged.join(newest, "path", "left").join(brought, "path", "left").select(
        "path", "snapshot_date", status.alias("status"), *counts
    )


def _empty_inventory(spark: SparkSession) -> DataFrame:
    cols = ", ".join(
        f"{c} {'int' if c == 'row_idx' else 'long' if c in stock_ops.QUANTITIES or c.startswith('storage') else 'string'}"
        for c in stock_ops.STOCK_TABLE_COLUMNS
    )
    return spark.createDataFrame([], f"snapshot_date date, {cols}")


# Reference SQL (DuckDB).

LATEST_DROP_PICK_SQL = """
SELECT path, modification_time,
       CASE WHEN regexp_full_match(regexp_extract(path, '([^/]*)\\.zip$', 1), '[0-9]{8}')
            THEN CAST(try_strptime(regexp_extract(path, '([^/]*)\\.zip$', 1), '%Y%m%d') AS DATE) END AS snapshot_date
FROM drop_archives ORDER BY modification_time DESC, path DESC LIMIT 1
"""

_HEADER_POS = "list_position(h, '{name}')"
STOCK_WORKBOOK_LOAD_SQL = f"""
WITH sheets AS (SELECT * FROM stock_sheet_rows WHERE sheet_idx > 0 AND sheet_idx < sheet_count - 1),
hdr AS (
  SELECT path, sheet_idx, list_transform(cells, lambda c: regexp_replace(c, '[\\r\\n]', '', 'g')) AS h
  FROM sheets WHERE row_idx = 1),
named AS (
  SELECT s.path, s.sheet, s.row_idx,
         {', '.join(f"s.cells[nullif({_HEADER_POS.format(name=n)}, 0)] AS {c}" for n, c in stock_ops.STOCK_HEADERS)}
  FROM sheets s LEFT JOIN hdr USING (path, sheet_idx)
  WHERE s.row_idx > 1 AND len(list_filter(s.cells, lambda c: c IS NOT NULL)) > 0),
kept AS (SELECT * FROM named WHERE sto_name IS DISTINCT FROM '{stock_ops.SUBTOTAL_MARKER}'),
typed AS (
  SELECT path, sheet, row_idx,
         regexp_replace(ssku, '^([0-9]+)\\.0$', '\\1') AS ssku,
         regexp_replace(p_sku, '^([0-9]+)\\.0$', '\\1') AS p_sku, sto_name,
         {', '.join(f"TRY_CAST(trunc(TRY_CAST({q} AS DOUBLE)) AS BIGINT) AS {q}" for q in stock_ops.QUANTITIES)},
         period, resell, grade
  FROM kept)
SELECT *, stockup + oversea_storage AS storage_to_send,
       stockup + oversea_storage + sz_storage + in_factory + qc AS storage_sum
FROM typed
"""
