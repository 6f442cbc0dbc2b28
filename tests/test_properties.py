"""Properties that hold on the real tables, and SKU normalisation against a plain-Python
version on generated text."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockplan.functions import normalize_sku
from stockplan.operators import stock as stock_ops
from stockplan.plans import demand, stock
from stockplan.plans import params as P

# Unicode White_Space characters.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"


def python_normalize(text, prefixes, suffixes, tokens):
    if text is None:
        return None
    out = text.strip(WHITE_SPACE)
    for p in prefixes:
        if out.startswith(p):
            out = out[len(p):]
    for s in suffixes:
        if out.endswith(s):
            out = out[: -len(s)]
    for t in tokens:
        out = out.replace(t, "")
    return out


PIECES = list("AB-#FN.E*" + WHITE_SPACE + "\x1c") + ["FBA-", "-NEW", "A.*"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=30))
def test_normalize_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_sku(F.col("v"), ["FBA-", "A.*"], ["-NEW"], ["#", "E"])).collect()]
    assert got == [python_normalize(v, ["FBA-", "A.*"], ["-NEW"], ["#", "E"]) for v in values]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_site_shares_sum_to_one(spark, folder):
    mix = demand.site_mix(spark, folder)
    sums = mix.groupBy("sku").agg(F.sum("qty").alias("q"), F.sum("country_ratio").alias("r")).where("q <> 0")
    assert sums.where(F.abs(F.col("r") - 1) > 1e-9).count() == 0
    assert sums.count() > 0


def test_repartitioning_changes_nothing(spark, folder):
    from stockplan.sources.tables import read_table

    base = stock.stock_summary(spark, folder)
    lines = read_table(spark, folder, "stock_lines").repartition(7, "row_ord")
    measured = stock_ops.read_snapshot(stock_ops.stock_measures(lines, P.SUBTOTAL_MARKER), P.STOCK_SNAPSHOT)
    again = stock_ops.stock_summary(measured, P.SITE_ALIASES, P.SKU_PREFIXES, P.SKU_SUFFIXES, P.SKU_TOKENS)
    assert sorted(base.collect()) == sorted(again.collect())


def test_train_and_test_partition_the_input(spark, data_root):
    from stockplan.plans import features

    split = features.ordered_split(spark, f"{data_root}/odd")
    assert set(r.split for r in split.select("split").distinct().collect()) <= {"train", "test"}
    assert split.count() == spark.read.parquet(f"{data_root}/odd/listing_days.parquet").count()
