"""Ordering jobs: order plan for the period and its typed record forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import ordering as ops
from stockplan.operators.common import months_from
from stockplan.plans import params as P
from stockplan.plans.demand import COMBINED_CTE, SKU_MAP_LOAD_SQL, combined_forecast, forecast_load, sku_map_load
from stockplan.plans.stock import POSITION_CTE, domestic_stock, stock_position, stock_summary
from stockplan.session import job_path
from stockplan.sources.writers import write_table


def order_plan_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The period order plan as a lazy DataFrame."""
    return ops.order_plan(combined_forecast(spark, folder), stock_position(spark, folder), P.ORDER_PERIOD)


# Reference SQL (DuckDB).

ORDER_PLAN_SQL = f"""
WITH {COMBINED_CTE},{POSITION_CTE},
series AS (
  SELECT source, line_id, sku, site,
         list(struct_pack(month := month, qty := qty, cum_qty := cum_qty) ORDER BY month) AS vals
  FROM combined GROUP BY source, line_id, sku, site),
kept AS (SELECT DISTINCT source, sku, site, vals FROM series),
period_rows AS (
  SELECT source, sku, site,
         list_filter(vals, lambda v: v.month = DATE '{P.ORDER_PERIOD}')[1].qty AS qty,
         list_filter(vals, lambda v: v.month = DATE '{P.ORDER_PERIOD}')[1].cum_qty AS cum_qty
  FROM kept),
joined AS (
  SELECT r.*, p.storage_to_send, p.domestic_sum
  FROM period_rows r LEFT JOIN position p ON p.sku = r.sku AND p.site = r.site),
totals AS (
  SELECT sku, CAST(sum(cum_qty) AS BIGINT) AS predsum,
         CAST(coalesce(sum(qty), 0) - coalesce(sum(storage_to_send), 0) AS BIGINT) AS shortage
  FROM joined GROUP BY sku)
SELECT j.source, j.sku, j.site, j.qty, t.predsum,
       j.qty / CAST(nullif(t.predsum, 0) AS DOUBLE) AS pred_ratio,
       j.storage_to_send, j.domestic_sum, t.shortage,
       j.domestic_sum - t.shortage AS total_ordering,
       (j.domestic_sum - t.shortage) * (j.qty / CAST(nullif(t.predsum, 0) AS DOUBLE)) AS site_ordering
FROM joined j JOIN totals t USING (sku)
"""


def order_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Order quantity per SKU and site for the period, written as the order plan table and
    read back from it."""
    target = job_path(spark, "tables", "order_plan", folder)
    write_table(order_plan_frame(spark, folder), target)
    return spark.read.parquet(target)


def parent_order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The period's order quantities per parent SKU in packs, for purchasing."""
    return ops.parent_rollup(order_plan_frame(spark, folder), sku_map_load(spark, folder))


def site_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per parent SKU and site, the stock pool less the demand of the whole horizon."""
    pools = stock_summary(spark, folder).select("p_sku", "site", F.col("storage").alias("balance")).distinct()
    last = months_from(P.HORIZON_START, P.HORIZON_MONTHS)[-1]
    parents = domestic_stock(spark, folder).where("p_sku IS NOT NULL").select(F.col("ssku").alias("sku"), "p_sku")
    demand = forecast_load(spark, folder).where(F.col("month") == F.lit(last)).join(parents, "sku")
    both = pools.unionByName(demand.select("p_sku", "site", (-F.col("cum_qty")).alias("balance")))
    return both.groupBy("p_sku", "site").agg(F.sum("balance").alias("balance"))


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which sites can cover which other sites' shortages before anything is ordered."""
    return ops.plan_transfers(site_balances(spark, folder))


PARENT_ORDER_ROLLUP_SQL = f"""
WITH plan AS ({ORDER_PLAN_SQL}), links AS ({SKU_MAP_LOAD_SQL}),
needs AS (SELECT sku, max(total_ordering) AS total FROM plan GROUP BY sku),
agreement AS (
  SELECT sku, count(DISTINCT p_sku) AS parents, count(DISTINCT ratio) FILTER (WHERE NOT isnan(ratio)) AS ratios,
         min(ratio) FILTER (WHERE NOT isnan(ratio)) AS ratio
  FROM links GROUP BY sku),
parents AS (SELECT DISTINCT sku, p_sku FROM links),
rated AS (
  SELECT coalesce(p.p_sku, n.sku) AS p_sku, coalesce(a.ratio, 1) * greatest(-n.total, 0) AS qty,
         n.total IS NOT NULL AND (a.sku IS NULL OR (a.parents = 1 AND a.ratios = 1)) AS known
  FROM needs n LEFT JOIN parents p USING (sku) LEFT JOIN agreement a USING (sku))
SELECT p_sku, count(*) AS skus, count(*) FILTER (WHERE NOT known) AS unresolved,
       CAST(coalesce(sum(qty) FILTER (WHERE known), 0) AS DOUBLE) AS order_qty
FROM rated GROUP BY p_sku
"""
