"""Ordered split, metrics and best-row rules on small rows built here."""

from __future__ import annotations

import math

import pytest

from stockplan.operators import  sales


def test_average_price_null_or_nan_poisons(spark):
    df = spark.createDataFrame(
        [("s", "a", "US", 0.0), ("s", "a", "US", None), ("t", "b", "US", 0.0), ("t", "b", "US", 0.0),
         ("u", "c", "US", float("nan")), ("v", "d", "US", 2.0), ("v", "d", "US", 4.0)],
        "sku string, asin string, country string, price double",
    )
    got = {r.sku: r.price for r in sales.average_price(df).collect()}
    assert got == {"s": None, "t": 0.0, "u": None, "v": 3.0}


def test_trailing_month_is_calendar_month(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("a", dt.date(2021, 2, 28), 1), ("a", dt.date(2021, 3, 1), 2), ("a", dt.date(2021, 3, 31), None)],
        "sku string, date date, sales long",
    )
    assert sales.trailing_units(df, dt.date(2021, 3, 31), 1).collect()[0].units == 2
