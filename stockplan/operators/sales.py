"""Sales: settled daily sales, unit totals, price points and average prices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.functions import nan_to_null


def settled_sales(listings: DataFrame, as_of: dt.date, country: str, lag_days: int = 2) -> DataFrame:
    """Daily sales of one country strictly before ``as_of − lag_days``, the last days still
    being corrected left out. Both predicates are literals, so they reach the Parquet scan
    (and prune ``country``/``year`` partitions when the table is partitioned that way)."""
    cutoff = F.date_sub(F.lit(as_of), lag_days)
    return listings.where((F.col("country") == F.lit(country)) & (F.col("date") < cutoff)).select(
        F.lit(country).alias("country"), "sku", "date", F.col("units_ordered").alias("sales")
    )


def union_shards(shards: Sequence[DataFrame], country: str) -> DataFrame:
    """Stack separately stored yearly shards of one country, tagging the country; duplicate
    rows stay."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), shards)
    return stacked.withColumn("country", F.lit(country))


def unit_totals(df: DataFrame, keys: Sequence[str], measure: str = "units_ordered", name: str = "units") -> DataFrame:
    """Sum of ``measure`` per key, nulls skipped, 0 when all are null; repeated rows each count.
    Combined map-side before the shuffle, so a hot SKU costs one row per task."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias(name))


def trailing_units(settled: DataFrame, as_of: dt.date, months: int = 1) -> DataFrame:
    """Units per SKU on dates strictly after ``as_of`` minus ``months`` calendar months."""
    since = F.add_months(F.lit(as_of), -months)
    return unit_totals(settled.where(F.col("date") > since), ["sku"], "sales")


def category_daily_units(listings: DataFrame, category: str | None = None) -> DataFrame:
    """Positive sales per category (as stored) and day, optionally for one category."""
    rows = listings.where((F.col("units_ordered") > 0) & F.col("category").isNotNull())
    if category is not None:
        rows = rows.where(F.col("category") == F.lit(category))
    return rows.groupBy("category", "date").agg(F.sum("units_ordered").cast("long").alias("units"))


def price_history(listings: DataFrame) -> DataFrame:
    """Distinct (sku, asin, date, price) points, NaN read as null. The yearly shards are
    disjoint by date, so deduplicating per shard equals one distinct over the table."""
    return listings.select("sku", "asin", "date", nan_to_null(F.col("price")).alias("price")).distinct()


def price_history_shards(shards: Sequence[DataFrame]) -> DataFrame:
    """Distinct price points within each separately stored shard, then stacked; a point
    present in two shards appears twice."""
    return reduce(lambda a, b: a.unionByName(b), [price_history(s) for s in shards])


def average_price(listings: DataFrame, keys: Sequence[str] = ("sku", "asin", "country")) -> DataFrame:
    """Unweighted mean price per key; zeros count, and one null or NaN price makes it null."""
    price = nan_to_null(F.col("price"))
    return listings.groupBy(*keys).agg(
        F.when(F.count(price) == F.count(F.lit(1)), F.avg(price)).alias("price")
    )
