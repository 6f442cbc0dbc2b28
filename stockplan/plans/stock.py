"""Stock jobs: snapshot reads, SKU clean-up, site pools and domestic stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions import map_site, normalize_sku
from stockplan.operators import stock as ops
from stockplan.plans import params as P
from stockplan.plans.sql_common import norm_sql, site_sql
from stockplan.sources.tables import read_table

RULES = (P.SKU_PREFIXES, P.SKU_SUFFIXES, P.SKU_TOKENS)


def measures(spark: SparkSession, folder: str) -> DataFrame:
    """Stock lines without subtotal rows, with the stock measures (all columns kept)."""
    return ops.stock_measures(read_table(spark, folder, "stock_lines"), P.SUBTOTAL_MARKER)


def snapshot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measured stock lines of the standard snapshot date."""
    return ops.read_snapshot(measures(spark, folder), P.STOCK_SNAPSHOT)


def snapshot_stock_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock line of the standard snapshot date, unchanged."""
    return ops.read_snapshot(read_table(spark, folder, "stock_lines"), P.STOCK_SNAPSHOT)


def sku_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw parent SKU next to its normalised form."""
    raw = read_table(spark, folder, "stock_lines").where(F.col("p_sku").isNotNull()).select(F.col("p_sku").alias("raw")).distinct()
    return raw.select("raw", normalize_sku(F.col("raw"), *RULES).alias("sku"))


def site_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct forecast site label and warehouse name next to its site code."""
    labels = (
        read_table(spark, folder, "forecast_lines").select(F.col("site_label").alias("label"))
        .unionByName(read_table(spark, folder, "stock_lines").select(F.col("sto_name").alias("label")))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    return labels.select("label", map_site(F.col("label"), P.SITE_ALIASES).alias("site"))


def sku_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised parent SKUs over all stock lines."""
    return ops.sku_universe(read_table(spark, folder, "stock_lines"), *RULES)


def stock_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Stock lines without subtotal rows, with shippable and total stock."""
    return measures(spark, folder).select(
        "row_ord", "snapshot_date", "ssku", "p_sku", "sto_name", "sz_storage", "in_factory", "qc",
        "storage_to_send", "storage_sum",
    )


def stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per selling SKU, parent and site, the parent's pooled shippable stock at the site."""
    return ops.stock_summary(snapshot_measures(spark, folder), P.SITE_ALIASES, *RULES)


def domestic(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic stock per selling SKU, with its first parent and position."""
    return ops.domestic_stock(snapshot_measures(spark, folder), *RULES)


def domestic_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Per selling SKU, domestic stock from its first non-null quantities, and first parent."""
    return domestic(spark, folder).select("ssku", "p_sku", "domestic_sum")


def domestic_once_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic stock counted once per distinct amount, in SKU position order."""
    return ops.count_once_by_value(domestic(spark, folder), "domestic_sum", "position", "domestic_once").select(
        "ssku", "domestic_sum", "domestic_once"
    )


def stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Site stock pools with each SKU's domestic stock on its first parent's rows."""
    return ops.stock_position(stock_summary(spark, folder), domestic(spark, folder))


def stock_snapshot_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled shippable stock per parent SKU and site in every weekly snapshot, with its
    change from the pair's previous snapshot."""
    return ops.stock_trend(measures(spark, folder), P.SITE_ALIASES, *RULES)


# Reference SQL (DuckDB, tables registered as views under their names).

SNAPSHOT_STOCK_READ_SQL = f"SELECT * FROM stock_lines WHERE snapshot_date = DATE '{P.STOCK_SNAPSHOT}'"

SKU_NORMALIZE_SQL = f"""
SELECT raw, {norm_sql('raw')} AS sku
FROM (SELECT DISTINCT p_sku AS raw FROM stock_lines WHERE p_sku IS NOT NULL)
"""

SITE_LABEL_MAP_SQL = f"""
WITH labels AS (
  SELECT site_label AS label FROM forecast_lines
  UNION SELECT sto_name FROM stock_lines WHERE sto_name IS NOT NULL)
SELECT label, {site_sql('label')} AS site FROM labels
"""

SKU_UNIVERSE_SQL = f"SELECT DISTINCT {norm_sql('p_sku')} AS sku FROM stock_lines WHERE p_sku IS NOT NULL"

MEASURES_CTE = f"""
measured AS (
  SELECT *, stockup + oversea_storage AS storage_to_send,
         stockup + oversea_storage + sz_storage + in_factory + qc AS storage_sum
  FROM stock_lines WHERE sto_name IS DISTINCT FROM '{P.SUBTOTAL_MARKER}')"""

STOCK_MEASURES_SQL = f"""
WITH {MEASURES_CTE}
SELECT row_ord, snapshot_date, ssku, p_sku, sto_name, sz_storage, in_factory, qc, storage_to_send, storage_sum
FROM measured
"""

SUMMARY_CTE = f"""{MEASURES_CTE},
pool_rows AS (
  SELECT ssku, {norm_sql('p_sku')} AS p_sku, {site_sql('sto_name')} AS site, storage_to_send
  FROM measured WHERE snapshot_date = DATE '{P.STOCK_SNAPSHOT}'),
pool_kept AS (SELECT * FROM pool_rows WHERE p_sku IS NOT NULL AND site IS NOT NULL),
pools AS (SELECT p_sku, site, CAST(coalesce(sum(storage_to_send), 0) AS BIGINT) AS storage FROM pool_kept GROUP BY p_sku, site),
summary AS (
  SELECT DISTINCT k.ssku, k.p_sku, k.site, pools.storage
  FROM pool_kept k JOIN pools USING (p_sku, site) WHERE k.ssku IS NOT NULL)"""

STOCK_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT ssku, p_sku, site, storage FROM summary"

DOMESTIC_BODY_CTE = f"""
dom_rows AS (SELECT * FROM measured WHERE snapshot_date = DATE '{P.STOCK_SNAPSHOT}' AND ssku IS NOT NULL),
domestic AS (
  SELECT ssku,
         {norm_sql('arg_min(p_sku, row_ord) FILTER (WHERE p_sku IS NOT NULL)')} AS p_sku,
         CAST(coalesce(arg_min(sz_storage, row_ord) FILTER (WHERE sz_storage IS NOT NULL), 0)
            + coalesce(arg_min(in_factory, row_ord) FILTER (WHERE in_factory IS NOT NULL), 0)
            + coalesce(arg_min(qc, row_ord) FILTER (WHERE qc IS NOT NULL), 0) AS BIGINT) AS domestic_sum,
         min(row_ord) AS position
  FROM dom_rows GROUP BY ssku)"""

DOMESTIC_CTE = f"{MEASURES_CTE},{DOMESTIC_BODY_CTE}"

DOMESTIC_STOCK_SQL = f"WITH {DOMESTIC_CTE} SELECT ssku, p_sku, domestic_sum FROM domestic"

DOMESTIC_ONCE_BY_VALUE_SQL = f"""
WITH {DOMESTIC_CTE}
SELECT ssku, domestic_sum,
       CASE WHEN row_number() OVER (PARTITION BY domestic_sum ORDER BY position) = 1 THEN domestic_sum ELSE 0 END
         AS domestic_once
FROM domestic
"""

POSITION_CTE = f"""{SUMMARY_CTE},
{DOMESTIC_BODY_CTE},
position AS (
  SELECT s.ssku AS sku, s.p_sku, s.site, s.storage AS storage_to_send, d.domestic_sum
  FROM summary s LEFT JOIN domestic d ON d.ssku = s.ssku AND d.p_sku = s.p_sku)"""

STOCK_POSITION_SQL = f"WITH {POSITION_CTE} SELECT * FROM position"

STOCK_SNAPSHOT_TREND_SQL = f"""
WITH {MEASURES_CTE},
pools AS (
  SELECT {norm_sql('p_sku')} AS p_sku, {site_sql('sto_name')} AS site, snapshot_date,
         CAST(coalesce(sum(storage_to_send), 0) AS BIGINT) AS storage
  FROM measured
  WHERE {norm_sql('p_sku')} IS NOT NULL AND {site_sql('sto_name')} IS NOT NULL
  GROUP BY ALL)
SELECT p_sku, site, snapshot_date, storage,
       storage - lag(storage) OVER (PARTITION BY p_sku, site ORDER BY snapshot_date) AS change
FROM pools
"""


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """How many days each parent SKU's stock at a site lasts at the last month's pace of sales."""
    listings = read_table(spark, folder, "listing_days")
    return ops.stock_cover(stock_summary(spark, folder), listings, P.STOCK_SNAPSHOT, P.SETTLE_LAG_DAYS)


STOCK_COVER_DAYS_SQL = f"""
WITH {SUMMARY_CTE},
recent AS (
  SELECT * FROM listing_days
  WHERE date > DATE '{P.STOCK_SNAPSHOT}' - INTERVAL 1 MONTH
    AND date < DATE '{P.STOCK_SNAPSHOT}' - INTERVAL {P.SETTLE_LAG_DAYS} DAY),
covered AS (
  SELECT s.p_sku, s.site, any_value(s.storage) AS storage,
         CAST(coalesce(sum((SELECT sum(units_ordered) FROM recent r WHERE r.sku = s.ssku AND r.country = s.site)), 0)
              AS BIGINT) AS units
  FROM summary s GROUP BY s.p_sku, s.site)
SELECT *, CASE WHEN units > 0 THEN storage * 27 / units END AS cover_days FROM covered
"""
