"""Data audits of listing days: missing values and zero prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_missing(listings: DataFrame, col: str = "market_cap") -> DataFrame:
    """One (sku, asin) per SKU that has a listing day with ``col`` null or NaN; the listing
    shown is the smallest asin among those days."""
    missing = F.col(col).isNull() | F.isnan(F.col(col))
    return listings.where(missing).groupBy("sku").agg(F.min("asin").alias("asin"))


def audit_unpriced(average: DataFrame) -> DataFrame:
    """Listings whose average price is exactly 0 (null averages are not reported)."""
    return average.where(F.col("price") == 0)


def zero_price_rows(listings: DataFrame) -> DataFrame:
    """Every listing day sold at price 0 (null and NaN excluded), newest first."""
    return (
        listings.where(F.col("price") == 0)
        .orderBy(F.col("date").desc(), "sku", "asin", "country")  # a day's rows spread over several tasks
        .select("sku", "date", "units_ordered")
    )


def zero_price_top(listings: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` SKU-days with the most units at price 0, ties by sku then date. The limit
    is the report; Spark plans it as a per-partition top-k merged once."""
    return (
        listings.where(F.col("price") == 0)
        .groupBy("sku", "date")
        .agg(F.coalesce(F.sum("units_ordered"), F.lit(0)).cast("long").alias("units_ordered"))
        .orderBy(F.col("units_ordered").desc(), F.col("sku").asc(), F.col("date").asc())
        .limit(k)
    )


def late_loads(listings: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per country and month of the listing date: rows, rows loaded more than ``lag_days``
    days after their date, their share, and the longest delay in days."""
    delay = F.datediff(F.to_date(F.col("loaded_at")), F.col("date"))
    late = delay > lag_days
    return (
        listings.withColumn("_delay", delay)
        .groupBy("country", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
            F.max("_delay").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
        .select("country", "month", "rows", "late_rows", "late_share", "max_delay_days")
    )
