"""Order reconciliation, stock transfers and the backfill of deliveries, against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockplan.operators.ordering import plan_transfers, reconcile_orders
from stockplan.plans import io, ordering, records
from tests.test_io import _gbk_zip


def test_only_the_last_submitted_order_counts(spark):
    day = [dt.datetime(2021, 5, d) for d in (1, 2)]
    submitted = spark.createDataFrame(
        [("a", "us", 1, day[1], 5), ("a", "us", 2, day[1], 7), ("a", "us", 3, day[0], 9), ("a", "US", 4, day[0], -1), (None, "us", 5, day[0], 2)],
        "sku string, site string, record_id long, received_at timestamp_ntz, site_ordering long",
    )
    planned = spark.createDataFrame([("a", "us", -3), ("a", "us", 1), ("b", "de", 4)], "sku string, site string, site_ordering long")
    found = {tuple(r) for r in reconcile_orders(submitted, planned).collect()}
    assert found == {
        ("a", "us", 2, 7, -2, 9), ("a", "US", 4, -1, None, -1), (None, "us", 5, 2, None, 2), ("b", "de", None, None, 4, -4),
    }


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_reconciliation_covers_both_inputs(spark, data_root, table):
    folder = f"{data_root}/{table}"
    received = {r.record_id: r.received_at for r in spark.read.parquet(f"{folder}/order_records.parquet").collect()}
    last, planned = {}, defaultdict(int)
    for r in records.order_records_conform(spark, folder).where("valid").collect():
        last[r.sku, r.site] = max(last.get((r.sku, r.site), (dt.datetime.min,)), (received[r.record_id], r.record_id, r.site_ordering))
    for r in records.order_plan_records(spark, folder).collect():
        planned[r.sku, r.site] += r.site_ordering
    found = {(r.sku, r.site): tuple(r)[2:] for r in records.order_reconciliation(spark, folder).collect()}
    assert found.keys() == last.keys() | planned.keys()
    for pair, row in found.items():
        _, record, submitted = last.get(pair, (None, None, None))
        assert row == (record, submitted, planned.get(pair), (submitted or 0) - planned.get(pair, 0))


def transfers(balances):
    """Serve short sites in turn, as a planner would by hand."""
    of_parent, moves = defaultdict(dict), {}
    for parent, site, balance in balances:
        of_parent[parent][site] = balance
    for parent, left in of_parent.items():
        short = sorted((b, s) for s, b in left.items() if b < 0)
        spare = sorted((-b, s) for s, b in left.items() if b > 0)
        for lack, to in short:
            for _, source in spare:
                qty = min(-lack, left[source])
                if qty > 0:
                    moves[parent, source, to] = qty
                    lack, left[source] = lack + qty, left[source] - qty
    return moves


@pytest.mark.parametrize("table", [None, "odd", "sf0.01"])
def test_surplus_goes_to_the_shortest_site_first(spark, data_root, table):
    rows = [("p", "a", 5), ("p", "b", 5), ("p", "c", -7), ("p", "d", -7), ("p", "e", 0), ("q", "a", 9), ("r", "a", -9), ("s", "a", 3), ("s", "b", -1)]
    if table:
        balances = ordering.site_balances(spark, f"{data_root}/{table}")
        rows, found = [tuple(r) for r in balances.collect()], ordering.stock_transfer_plan(spark, f"{data_root}/{table}")
    else:
        found = plan_transfers(spark.createDataFrame(rows, "p_sku string, site string, balance long"))
    found = found.collect()
    assert found and {tuple(r)[:3]: r.qty for r in found} == transfers(rows) and len(found) == len(transfers(rows))


def test_backfill_loads_one_delivery_for_each_date(spark, data_root, scratch):
    drops = spark.read.parquet(f"{data_root}/sf0.01/drop_archives.parquet")
    first = drops.orderBy("modification_time").first()
    good, later = bytes(first.content), first.modification_time + dt.timedelta(days=400)
    folder, day = first.path.rsplit("/", 1)
    # Deliveries that are broken in different ways, made up for the test.
    extra = [
        (f"{folder}/again/{day}", later, good),
        (f"{folder}/nodate.zip", later, good),
        (f"{folder}/20200101.zip", later, b"no archive"),
        (f"{folder}/20200102.zip", later, _gbk_zip({"x/": b"", "x/note.txt": b"hello"})),
        (f"{folder}/20200103.zip", later, _gbk_zip({"x/stock.xlsx": b"no workbook"})),
    ]
    more = spark.createDataFrame(extra, "path string, modification_time timestamp_ntz, content binary")
    more = more.withColumn("length", F.octet_length("content").cast("long"))
    drops.unionByName(more.select(drops.columns)).write.parquet(f"{scratch}/drop_archives.parquet")
    drops.where(F.col("path") == first.path).write.parquet(f"{scratch}/one/drop_archives.parquet")

    found = {r.path: r for r in io.delivery_backfill(spark, scratch).collect()}
    assert len(found) == drops.count() + len(extra)
    assert [found[path].status for path, *_ in extra] == ["loaded"] + ["failed"] * 4
    assert found[first.path].status == "superseded"
    assert all((r.lines is None) == (r.storage_to_send is None) == (r.status == "failed") for r in found.values())
    alone = io.drop_to_inventory(spark, f"{scratch}/one").agg(F.count("*"), F.sum("storage_to_send")).first()
    for path in (first.path, extra[0][0]):
        assert (found[path].lines, found[path].storage_to_send) == tuple(alone) and alone[0] > 0

    history = spark.read.parquet(io.job_path(spark, "tables", "stock_history", scratch))
    held = {r.snapshot_date: r["count"] for r in history.groupBy("snapshot_date").count().collect()}
    assert held == {r.snapshot_date: r.lines for r in found.values() if r.status == "loaded" and r.lines}
    assert {r.path: r for r in io.delivery_backfill(spark, scratch).collect()} == found
    again = spark.read.parquet(io.job_path(spark, "tables", "stock_history", scratch))
    assert again.count() == sum(held.values())
