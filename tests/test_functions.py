"""Scalar functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stockplan.functions import (
    encode_text,
    is_json_object,
    is_promo_month,
    key_string,
    map_site,
    normalize_sku,
    parse_month,
    percentage_weight,
    snapshot_date,
)

RULES = (["FBA-"], ["-NEW"], ["#"])
ALIASES = [("United States", "US"), ("USA", "US"), ("US", "US"), ("Germany", "DE"), ("DE", "DE")]


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_sku_edge_cases(spark):
    raw = ["FBA-FBA-A", "A-NEW#", " A#　", "a", "\tFBA-X-NEW-NEW ", "A-NEW-", "FBA-", "", None, "B#C#"]
    want = ["FBA-A", "A-NEW", "A", "a", "X-NEW", "A-NEW-", "", "", None, "BC"]
    assert _one(spark, raw, lambda c: normalize_sku(c, *RULES)) == want


def test_normalize_sku_quotes_regex_characters(spark):
    got = _one(spark, ["a.b+c", "xa.b+c", "(x)y"], lambda c: normalize_sku(c, ["a.b+"], ["y"], ["("]))
    assert got == ["c", "xa.b+c", "x)"]


def test_normalize_sku_is_not_idempotent(spark):
    once = _one(spark, ["FBA-FBA-A"], lambda c: normalize_sku(c, *RULES))
    twice = _one(spark, once, lambda c: normalize_sku(c, *RULES))
    assert once == ["FBA-A"] and twice == ["A"]


def test_map_site_alias_order_wins(spark):
    labels = ["Germany / United States", "Mars", "us west 2", " Amazon US ", "USA shop", None]
    got = _one(spark, labels, lambda c: map_site(c, ALIASES))
    assert got == ["US", "Mars", "us west 2", "US", "US", None]
    assert _one(spark, ["Mars"], lambda c: map_site(c, ALIASES, unmatched="first_char")) == ["M"]


def test_key_string(spark):
    got = _one(spark, ["7030042.0", "7030042", "12.50", "A.0", "1.0.0", None], key_string)
    assert got == ["7030042", "7030042", "12.50", "A.0", "1.0.0", None]


def test_parse_month(spark):
    got = _one(spark, ["202105", "202113", "2021-05", "20210", "202105\n", None], parse_month)
    assert got == [dt.date(2021, 5, 1), None, None, None, None, None]


def test_snapshot_date(spark):
    paths = ["inbound/g00/20210510.zip", "x/20211301.zip", "x/notes.zip", "x/20210510.txt", "20210511.zip"]
    assert _one(spark, paths, snapshot_date) == [dt.date(2021, 5, 10), None, None, None, dt.date(2021, 5, 11)]


def test_percentage_weight(spark):
    assert _one(spark, [0.0, 10.0, -2.0], percentage_weight, "v double") == [0.0, 0.01, 0.25]


def test_encode_text_round_trips(spark):
    # made-up bodies for the test: quotes, escapes, control and non-ASCII characters
    bodies = ['{"a": 1}', 'say "hi"\n\ttab\\', "汇总 ✓", "", None, "\u0001"]
    encoded = _one(spark, bodies, encode_text)
    assert encoded[4] == "null"
    assert [json.loads(e) for e in encoded] == bodies


def test_is_json_object(spark):
    got = _one(spark, ['{"a": 1}', "[1]", "{bad", "", None, "3"], is_json_object)
    assert got == [True, False, False, False, False, False]


def test_is_promo_month(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 11, 3), "Nov,Dec"), (dt.date(2021, 5, 3), "Nov, Dec"), (dt.date(2021, 12, 1), " Dec"),
         (dt.date(2021, 1, 1), None), (dt.date(2021, 1, 1), ""), (dt.date(2021, 5, 1), "jan, may"), (dt.date(2021, 3, 1), "jan,may")],
        "d date, m string",
    )
    assert [r[0] for r in df.select(is_promo_month(F.col("d"), F.col("m"))).collect()] == [1, 0, 1, 0, 0, 1, 0]
