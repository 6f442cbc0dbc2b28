"""The hand-worked stock, shortage and order-plan example, nulls included."""

from __future__ import annotations

import datetime as dt

import pytest

from stockplan.operators import demand, ordering, stock

RULES = (["FBA-"], ["-NEW"], ["#"])
ALIASES = [("United States", "US"), ("Germany", "DE")]
AUG, SEP = dt.date(2021, 8, 1), dt.date(2021, 9, 1)


@pytest.fixture
def inventory(spark):
    rows = [
        (1, "A1", "FBA-A", "United States East", 10, 20, 5, 10, 0),
        (2, "A1", "A", "Germany Hub", 0, 8, 5, 10, 0),
        (3, "A2", "A-NEW", "United States West", 5, 15, None, 15, 0),
        (4, "A1", "A", "汇总", 10, 28, 5, 10, 0),
        (5, "B1", "B#", "United States East", None, 7, 1, 1, 1),
        (6, "C1", "C", "Mars", 4, 4, 0, 0, 0),
    ]
    schema = (
        "row_ord long, ssku string, p_sku string, sto_name string, stockup long, oversea_storage long, "
        "sz_storage long, in_factory long, qc long"
    )
    return stock.stock_measures(spark.createDataFrame(rows, schema))


@pytest.fixture
def forecast(spark):
    lines = [
        ("A1", "United States web", 20.5, 30.5),
        ("A1", "United States shop", 10.0, 0.0),
        ("A2", "United States web", 5.0, 5.0),
        ("B1", "Germany", 3.0, 4.0),
        ("B1", "United States web", 2.0, 6.0),
    ]
    cells = []
    for line_id, (sku, label, aug, sep) in enumerate(lines):
        cells += [(len(cells), line_id, sku, label, AUG, aug), (len(cells) + 1, line_id, sku, label, SEP, sep)]
    horizon = spark.createDataFrame(
        cells, "cell_id long, line_id long, sku string, site_label string, month date, qty double"
    )
    return demand.consolidate_forecast(horizon, ALIASES, AUG, 2)


def test_truncation_follows_summing(spark, forecast):
    a1 = {(r["month"], r["qty"], r["cum_qty"]) for r in forecast.where("sku = 'A1' AND site = 'US'").collect()}
    assert a1 == {(AUG, 30, 30), (SEP, 30, 61)}


def test_order_plan(spark, inventory, forecast):
    summary = stock.stock_summary(inventory, ALIASES, *RULES)
    dom = stock.domestic_stock(inventory, *RULES)
    position = stock.stock_position(summary, dom)
    manual = spark.createDataFrame([], "line_id long, sku string, site string, month date, qty long, cum_qty long")
    plan = ordering.order_plan(demand.combine_forecasts(forecast, manual), position, SEP)
    got = {
        (r.sku, r.site): (r.qty, r.predsum, r.pred_ratio, r.storage_to_send, r.domestic_sum, r.shortage,
                          r.total_ordering, r.site_ordering)
        for r in plan.collect()
    }
    assert got[("A1", "US")][:2] == (30, 61) and got[("A1", "US")][3:7] == (50, 15, -20, 35)
    assert got[("A1", "US")][2] == pytest.approx(30 / 61) and got[("A1", "US")][7] == pytest.approx(35 * 30 / 61)
    assert got[("A2", "US")] == (5, 10, 0.5, 50, 15, -45, 60, 30.0)
    assert got[("B1", "DE")][:2] == (4, 15) and got[("B1", "DE")][3:] == (None, None, 10, None, None)
    assert got[("B1", "US")][:2] == (6, 15) and got[("B1", "US")][3:7] == (0, 3, 10, -7)
    assert got[("B1", "US")][7] == pytest.approx(-2.8)
    assert len(got) == 4


def test_value_keyed_dedup_restores_old_behaviour(spark, inventory):
    dom = stock.domestic_stock(inventory, *RULES)
    once = {r.ssku: r.domestic_once for r in stock.count_once_by_value(dom, "domestic_sum", "position", "domestic_once").collect()}
    assert once["A1"] == 15 and once["A2"] == 0
