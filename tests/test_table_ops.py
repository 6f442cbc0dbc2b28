"""Column helpers, sheet readers, watchlist sources and queue helpers on inputs built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stockplan.operators import demand, sales, tables
from stockplan.operators.messages import publish
from stockplan.plans import events, features, stock
from stockplan.sources import workbooks
from stockplan.streaming.messages import consume, subscribe
from tests.test_io import _xlsx

RULES = (["FBA-"], ["-NEW"], ["#"])


def test_select_drop_swap_stack_topk(spark):
    df = spark.createDataFrame([(1, "a", 3.0), (2, "b", None), (3, "c", 5.0)], "x long, y string, z double")
    assert tables.select_as(df, {1: "name", "x": "id"}).columns == ["name", "id"]
    assert tables.drop_columns(df, [0, "z"]).columns == ["y"]
    assert tables.swap_columns(df, 0, "z").columns == ["z", "y", "x"]
    other = spark.createDataFrame([("d", True)], "y string, w boolean")
    stacked = tables.stack([df, other])
    assert stacked.columns == ["x", "y", "z", "w"] and stacked.count() == 4
    assert [r.x for r in tables.sort_desc(df, "z", ["x"]).collect()] == [3, 1, 2]
    assert [r.x for r in tables.top_k(df, "z", 1).collect()] == [3]


def test_count_once_per_key(spark):
    df = spark.createDataFrame([("A", 1, 5), ("A", 2, 5), ("B", 3, 5)], "k string, pos long, v long")
    got = sorted(tuple(r) for r in tables.count_once(df, "v", ["k"], "pos", "once").select("k", "pos", "once").collect())
    assert got == [("A", 1, 5), ("A", 2, 0), ("B", 3, 5)]


def test_select_horizon_from_wide_sheet(spark):
    wide = spark.createDataFrame(
        [("7030042", "Amazon US", "x", 1.5, None, 3.0), ("B", "Mars", "y", float("nan"), 2.0, 9.0)],
        "SKU string, label string, note string, `202105` double, `202106` double, `202107` double",
    )
    got = sorted(tuple(r) for r in demand.select_horizon(wide, 2).collect())
    may, june = dt.date(2021, 5, 1), dt.date(2021, 6, 1)
    assert got == sorted([("7030042", "Amazon US", may, 1.5), ("7030042", "Amazon US", june, None),
                          ("B", "Mars", may, None), ("B", "Mars", june, 2.0)], key=repr)


def test_price_history_per_shard_keeps_cross_shard_repeats(spark):
    shard = spark.createDataFrame([("s", "a", dt.date(2020, 1, 1), 1.0)] * 2, "sku string, asin string, date date, price double")
    assert sales.price_history_shards([shard, shard]).count() == 2


def test_read_sheets_from_folder(spark, scratch):
    book = _xlsx([("notes", [(1, [("A1", "inline", "n")])]), ("NA", [(1, [("A1", "inline", "x")])]),
                  ("totals", [(1, [("A1", "inline", "t")])])], [])
    with open(os.path.join(scratch, "b.xlsx"), "wb") as fh:
        fh.write(book)
    rows = workbooks.read_workbooks(spark, scratch, skip_first=1, skip_last=1).collect()
    assert [(r.sheet, r.cells) for r in rows] == [("NA", ["x"])]
    assert [r.cells for r in workbooks.read_sheet(spark, scratch, "totals").collect()] == [["t"]]
    assert [r.sheet for r in workbooks.read_sheet(spark, scratch, 0).collect()] == ["notes"]


def test_publish_subscribe_consume(spark, scratch):
    rows = spark.createDataFrame(
        [(1, "m1", dt.datetime(2021, 5, 1), "a", "main", None, '{"rows": 3, "source": "s"}'),
         (2, "m2", dt.datetime(2021, 5, 2), "a", "audit", "heartbeat", None)],
        "seq long, msg_id string, ts timestamp_ntz, module string, queue string, topic string, body string",
    )
    target = os.path.join(scratch, "queues")
    publish(rows.drop("msg_id"), target)
    publish(rows.drop("msg_id"), target)
    assert spark.read.parquet(target).count() == 2
    src = os.path.join(scratch, "inbox")
    rows.write.parquet(src)
    seen = []

    def handler(batch, batch_id):
        seen.extend((batch_id, r.seq, r.source, r.rows, r.parsed) for r in batch.collect())

    consume(subscribe(spark, src, "main"), handler, os.path.join(scratch, "cp"))
    assert seen == [(0, 1, "s", 3, True)]


def test_command_line_runner(spark, data_root, scratch):
    from stockplan import run

    out = os.path.join(scratch, "out")
    run.main(["sku_universe", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() == run.JOBS["sku_universe"](spark, f"{data_root}/sf0.001").count()


def test_greatest_rows_need_no_sorted_aggregate(spark, data_root):
    rows = [("a", 3, 1, "x"), ("a", 5, 2, "y"), ("a", 5, 1, "z"), ("a", None, 0, "n"), (None, 1, 1, "k"), ("b", None, 2, "p"), ("b", None, 1, "q")]
    df = spark.createDataFrame(rows * 2, "key string, v int, tie int, value string")
    best = tables.greatest_rows(df, "key", F.col("v"), [F.col("tie")])
    assert sorted(map(tuple, best.collect()), key=str) == [("a", 5, 1, "z"), ("b", None, 1, "q"), (None, 1, 1, "k")]
    folder = f"{data_root}/sf0.001"
    for job in (features.category_best_row, events.module_latest_status, stock.domestic_stock):
        assert "SortAggregate" not in job(spark, folder)._jdf.queryExecution().toString(), job.__name__
