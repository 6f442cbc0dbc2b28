"""Record conformance, ranges, one-hot and vectors on small records built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stockplan.operators import validation
from stockplan.plans import params as P

TODAY = dt.date(2021, 6, 1)
MIDNIGHT = dt.datetime(2021, 6, 1)


def _conform(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "record_id long, payload string")
    return {r.record_id: r for r in validation.conform_orders(df, "payload", TODAY).collect()}


def test_conform_types_defaults_and_errors(spark):
    # made-up order records for the test
    payloads = [
        json.dumps({"sku": 7030042, "storage_to_send": 12.9, "predsum": "-5", "pred_ratio": "0.25",
                    "shortage": -3.7, "created_at": "2021-05-01", "updated_at": "2021-05-02 10:11:12",
                    "operator": "x"}),
        json.dumps({"sku": " A ", "site": None, "predsum": None, "shortage": None}),
        json.dumps({"storage_to_send": "12.5", "domestic_sum": "n/a", "pred_ratio": "n/a",
                    "created_at": "01/05/2021", "updated_at": 5, "site": True, "shortage": 1}),
        "[1, 2]",
        "{broken",
    ]
    got = _conform(spark, payloads)
    a = got[0]
    assert (a.sku, a.site, a.storage_to_send, a.predsum, a.pred_ratio, a.shortage) == ("7030042", "us", 12, -5, 0.25, -3)
    assert (a.domestic_sum, a.total_ordering, a.site_ordering) == (0, 0, 0)
    assert a.created_at == dt.datetime(2021, 5, 1) and a.updated_at == dt.datetime(2021, 5, 2, 10, 11, 12)
    assert a.errors == [] and a.valid
    b = got[1]
    assert (b.sku, b.site, b.predsum, b.shortage, b.created_at) == (" A ", "us", 0, 0, MIDNIGHT)
    assert b.errors == ["predsum_or_shortage"] and not b.valid
    c = got[2]
    assert c.errors == ["site", "storage_to_send", "domestic_sum", "pred_ratio", "created_at", "updated_at"]
    assert (c.storage_to_send, c.domestic_sum, c.pred_ratio, c.created_at, c.site, c.shortage) == (None,) * 5 + (1,)
    for bad in (got[3], got[4]):
        assert bad.errors == ["payload"] and bad.sku is None and not bad.valid


def test_order_plan_records_fill(spark):
    plan = spark.createDataFrame(
        [("A", "US", 3, None, 1.5, None, None, None, 2.9), ("B", "DE", None, 4, None, None, 7, -2, -2.9)],
        "sku string, site string, storage_to_send long, domestic_sum long, predsum double, pred_ratio double, "
        "shortage long, total_ordering long, site_ordering double",
    )
    rows = {r.sku: r for r in validation.fill_order_defaults(plan, TODAY).collect()}
    assert (rows["A"].predsum, rows["A"].pred_ratio, rows["A"].site_ordering, rows["A"].errors) == (1, 0.0, 2, [])
    assert (rows["B"].site_ordering, rows["B"].storage_to_send, rows["B"].errors) == (-2, 0, [])
    assert rows["A"].created_at == MIDNIGHT == rows["B"].updated_at
    both_null = spark.createDataFrame([("C", "US", None, None)], "sku string, site string, predsum long, shortage long")
    filled = both_null.select("*", *[F.lit(None).cast("long").alias(c) for c in
                                     ("storage_to_send", "domestic_sum", "total_ordering", "site_ordering")],
                              F.lit(None).cast("double").alias("pred_ratio"))
    assert validation.fill_order_defaults(filled, TODAY).collect()[0].errors == ["predsum_or_shortage"]


def test_ranges_edges_and_nan(spark):
    rows = [(1, 0, 1, 0.5, 17.33), (2, 2, -1, 11.5000001, -1.28), (3, None, None, float("nan"), None)]
    df = spark.createDataFrame(rows, "record_id long, cat_1 int, cat_2 int, dog double, bird double")
    got = {r.record_id: (r.errors, r.valid) for r in validation.check_ranges(df, P.FEATURE_RANGES, ["record_id"]).collect()}
    assert got == {1: ([], True), 2: (["cat_1", "cat_2", "dog", "bird"], False), 3: ([], True)}


def test_one_hot_and_vector(spark):
    rows = [(1, "1", 9, 9, 1.7, -0.2), (2, "2", None, None, 1.0, 0.0), (3, " 1", 0, 0, 1.0, 1.0), (4, None, 1, 0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "record_id long, category string, cat_1 int, cat_2 int, dog double, bird double")
    enc = {r.record_id: r for r in validation.one_hot(df, "category", ["1", "2"], "cat").collect()}
    assert (enc[1].cat_1, enc[1].cat_2, enc[1].error) == (1, 0, None)
    assert (enc[2].cat_1, enc[2].cat_2) == (0, 1)
    assert (enc[3].cat_1, enc[3].error) == (None, "unknown category")
    assert enc[4].error == "unknown category"
    vec = validation.one_hot(df, "category", ["1", "2"], "cat").where("record_id = 1")
    assert vec.select(validation.feature_vector(vec, ["cat_1", "cat_2", "dog", "bird"])).collect()[0][0] == [1.0, 0.0, 1.7, -0.2]


def test_raise_on_errors(spark):
    ok = spark.createDataFrame([(1, [])], "id long, errors array<string>")
    assert validation.raise_on_errors(ok).count() == 1
    bad = spark.createDataFrame([(1, ["dog"])], "id long, errors array<string>")
    with pytest.raises(Exception, match="invalid record"):
        validation.raise_on_errors(bad).collect()


def test_set_features_revalidates(spark):
    df = spark.createDataFrame([(1, 0, 1, 1.0, 0.0)], "record_id long, cat_1 int, cat_2 int, dog double, bird double")
    out = validation.set_features(df, {"dog": F.lit(12.0), "cat_1": F.lit(1)}, P.FEATURE_RANGES, keep=["record_id"]).collect()[0]
    assert (out.dog, out.cat_1, out.errors, out.valid) == (12.0, 1, ["dog"], False)
