"""Sales and audit jobs over listing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stockplan.operators import audits, sales
from stockplan.plans import params as P
from stockplan.plans.sql_common import nan_null
from stockplan.session import job_path
from stockplan.sources.tables import read_table
from stockplan.sources.writers import read_report, write_report


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_days")


def settled_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Settled US daily sales over every yearly shard, before as-of minus two days."""
    return sales.settled_sales(listings(spark, folder), P.SALES_AS_OF, P.SALES_COUNTRY, P.SETTLE_LAG_DAYS)


def sku_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per SKU and day over all countries and listings."""
    return sales.unit_totals(listings(spark, folder), ["sku", "date"])


def trailing_month_units(spark: SparkSession, folder: str) -> DataFrame:
    """Settled units per SKU over the calendar month before the as-of date."""
    return sales.trailing_units(settled_sales_load(spark, folder), P.SALES_AS_OF, 1)


def category_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Positive sales per category and day."""
    return sales.category_daily_units(listings(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listing price points per day."""
    return sales.price_history(listings(spark, folder))


def listing_average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean price per SKU, listing and country."""
    return sales.average_price(listings(spark, folder))


def audit_missing_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs with a listing day missing market capacity, one listing each; written as a report."""
    target = job_path(spark, "reports", "missing_market_cap", folder)
    write_report(audits.audit_missing(listings(spark, folder), "market_cap"), target)
    schema = StructType([StructField("sku", StringType()), StructField("asin", StringType())])
    return read_report(spark, target, schema)


def audit_unpriced_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose average price is zero; written as a report."""
    target = job_path(spark, "reports", "unpriced_listings", folder)
    write_report(audits.audit_unpriced(listing_average_price(spark, folder)), target)
    schema = StructType(
        [StructField(c, StringType()) for c in ("sku", "asin", "country")] + [StructField("price", DoubleType())]
    )
    return read_report(spark, target, schema)


def audit_zero_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing day sold at price zero, newest first."""
    return audits.zero_price_rows(listings(spark, folder))


def audit_zero_price_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 SKU-days with the most units sold at price zero."""
    return audits.zero_price_top(listings(spark, folder), P.TOP_K_ZERO_PRICE)


def late_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Listing days loaded later than the settlement lag, per country and month."""
    return audits.late_loads(listings(spark, folder), P.SETTLE_LAG_DAYS)


# Reference SQL (DuckDB).

SETTLED_CTE = f"""
settled AS (
  SELECT '{P.SALES_COUNTRY}' AS country, sku, date, units_ordered AS sales FROM listing_days
  WHERE country = '{P.SALES_COUNTRY}' AND date < DATE '{P.SALES_AS_OF}' - INTERVAL {P.SETTLE_LAG_DAYS} DAY)"""

SETTLED_SALES_LOAD_SQL = f"WITH {SETTLED_CTE} SELECT * FROM settled"

SKU_DAILY_UNITS_SQL = """
SELECT sku, date, CAST(coalesce(sum(units_ordered), 0) AS BIGINT) AS units FROM listing_days GROUP BY sku, date
"""

TRAILING_MONTH_UNITS_SQL = f"""
WITH {SETTLED_CTE}
SELECT sku, CAST(coalesce(sum(sales), 0) AS BIGINT) AS units FROM settled
WHERE date > DATE '{P.SALES_AS_OF}' - INTERVAL 1 MONTH GROUP BY sku
"""

CATEGORY_DAILY_UNITS_SQL = """
SELECT category, date, CAST(sum(units_ordered) AS BIGINT) AS units FROM listing_days
WHERE units_ordered > 0 AND category IS NOT NULL GROUP BY category, date
"""

PRICE_HISTORY_SQL = f"SELECT DISTINCT sku, asin, date, {nan_null('price')} AS price FROM listing_days"

AVERAGE_PRICE_CTE = f"""
average_price AS (
  SELECT sku, asin, country,
         CASE WHEN count({nan_null('price')}) = count(*) THEN avg({nan_null('price')}) END AS price
  FROM listing_days GROUP BY sku, asin, country)"""

LISTING_AVERAGE_PRICE_SQL = f"WITH {AVERAGE_PRICE_CTE} SELECT * FROM average_price"

AUDIT_MISSING_MARKET_CAP_SQL = """
SELECT sku, min(asin) AS asin FROM listing_days WHERE market_cap IS NULL OR isnan(market_cap) GROUP BY sku
"""

AUDIT_UNPRICED_LISTINGS_SQL = f"WITH {AVERAGE_PRICE_CTE} SELECT * FROM average_price WHERE price = 0"

AUDIT_ZERO_PRICE_ROWS_SQL = "SELECT sku, date, units_ordered FROM listing_days WHERE price = 0 ORDER BY date DESC"

AUDIT_ZERO_PRICE_TOP_SQL = f"""
SELECT sku, date, CAST(coalesce(sum(units_ordered), 0) AS BIGINT) AS units_ordered
FROM listing_days WHERE price = 0 GROUP BY sku, date
ORDER BY units_ordered DESC, sku, date LIMIT {P.TOP_K_ZERO_PRICE}
"""

LATE_LOAD_AUDIT_SQL = f"""
SELECT country, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > {P.SETTLE_LAG_DAYS}) AS late_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > {P.SETTLE_LAG_DAYS}) / count(*) AS late_share,
       max(CAST(loaded_at AS DATE) - date) AS max_delay_days
FROM listing_days GROUP BY ALL
"""
