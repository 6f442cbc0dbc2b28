"""Forecast jobs: horizon, consolidated and manual forecasts, pack ratios, site shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockplan.operators import demand as ops
from stockplan.plans import params as P
from stockplan.plans.sql_common import key_sql, nan_null, site_sql
from stockplan.sources.tables import read_table


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the first six month columns of the system forecast sheet, in long form."""
    return ops.forecast_horizon(
        read_table(spark, folder, "forecast_lines"), P.HORIZON_MONTHS, P.SYSTEM_FIRST_MONTH_COL, "system"
    )


def forecast_load(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and cumulative demand per SKU and mapped site over the horizon."""
    return ops.consolidate_forecast(forecast_horizon(spark, folder), P.SITE_ALIASES, P.HORIZON_START, P.HORIZON_MONTHS)


def manual_forecast_load(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-entered forecast lines in long form with per-line running totals."""
    return ops.manual_forecast(
        read_table(spark, folder, "forecast_lines"),
        P.HORIZON_START,
        P.MANUAL_MONTHS,
        P.MANUAL_FIRST_MONTH_COL,
        P.HORIZON_MONTHS,
    )


def combined_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """System and manual forecasts stacked, overlaps kept."""
    return ops.combine_forecasts(forecast_load(spark, folder), manual_forecast_load(spark, folder))


def sku_map_load(spark: SparkSession, folder: str) -> DataFrame:
    """SKU to parent map with pack ratio, entries with a parent only."""
    return ops.load_sku_map(read_table(spark, folder, "sku_links"))


def forecast_pack_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated forecast with each SKU's pack multiple."""
    return ops.attach_pack_ratio(forecast_load(spark, folder), sku_map_load(spark, folder))


def site_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Period forecast with pack ratio and each site's share of the SKU's demand."""
    return ops.site_mix(forecast_pack_ratio(spark, folder), P.ORDER_PERIOD)


def period_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per SKU, the order period's demand and running demand over all sites."""
    return ops.period_demand(forecast_load(spark, folder), P.ORDER_PERIOD)


def site_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated forecast with the US site recoded to the own web shop."""
    return ops.recode(forecast_load(spark, folder), "site", {"US": P.OWN_SHOP_LABEL})


# Reference SQL (DuckDB).

HORIZON_CTE = f"""
horizon AS (
  SELECT cell_id, line_id, sku, site_label,
         CASE WHEN regexp_full_match(month, '[0-9]{{6}}') THEN CAST(try_strptime(month || '01', '%Y%m%d') AS DATE) END
           AS month,
         {nan_null('qty')} AS qty
  FROM forecast_lines
  WHERE source = 'system' AND col_idx BETWEEN {P.SYSTEM_FIRST_MONTH_COL}
        AND {P.SYSTEM_FIRST_MONTH_COL + P.HORIZON_MONTHS - 1})"""

FORECAST_HORIZON_SQL = f"WITH {HORIZON_CTE} SELECT * FROM horizon"

HORIZON_MONTHS_CTE = f"""
horizon_months AS (
  SELECT CAST(unnest(generate_series(DATE '{P.HORIZON_START}', DATE '{P.HORIZON_START}'
         + INTERVAL {P.HORIZON_MONTHS - 1} MONTH, INTERVAL 1 MONTH)) AS DATE) AS month)"""

FORECAST_CTE = f"""{HORIZON_CTE},{HORIZON_MONTHS_CTE},
cells AS (
  SELECT {key_sql('sku')} AS sku, {site_sql('site_label')} AS site, month, qty
  FROM horizon WHERE month IS NOT NULL),
cell_sums AS (SELECT sku, site, month, sum(qty) AS s FROM cells GROUP BY sku, site, month),
grid AS (
  SELECT k.sku, k.site, m.month, coalesce(c.s, 0) AS s
  FROM (SELECT DISTINCT sku, site FROM cells) k CROSS JOIN horizon_months m
  LEFT JOIN cell_sums c ON c.sku = k.sku AND c.site = k.site AND c.month = m.month),
forecast AS (
  SELECT sku, site, month, CAST(trunc(s) AS BIGINT) AS qty,
         CAST(trunc(sum(s) OVER (PARTITION BY sku, site ORDER BY month ROWS UNBOUNDED PRECEDING)) AS BIGINT) AS cum_qty
  FROM grid)"""

FORECAST_LOAD_SQL = f"WITH {FORECAST_CTE} SELECT * FROM forecast"

MANUAL_CTE = f"""
manual_cells AS (
  SELECT line_id, {key_sql('sku')} AS sku, site_label AS site, col_idx, {nan_null('qty')} AS qty
  FROM forecast_lines WHERE source = 'manual'),
manual_lines AS (SELECT DISTINCT line_id, sku, site FROM manual_cells),
manual_grid AS (
  SELECT l.line_id, l.sku, l.site, i,
         (SELECT sum(c.qty) FROM manual_cells c
          WHERE c.line_id = l.line_id AND c.sku = l.sku AND c.site = l.site
            AND c.col_idx = {P.MANUAL_FIRST_MONTH_COL} + i) AS q
  FROM manual_lines l CROSS JOIN (SELECT unnest(range(0, {P.MANUAL_MONTHS})) AS i)),
manual AS (
  SELECT line_id, sku, site, CAST(DATE '{P.HORIZON_START}' + to_months(CAST(i AS INTEGER)) AS DATE) AS month,
         CAST(trunc(coalesce(q, 0)) AS BIGINT) AS qty,
         CASE WHEN i < {P.HORIZON_MONTHS} THEN CAST(trunc(sum(coalesce(q, 0)) OVER (
              PARTITION BY line_id, sku, site ORDER BY i ROWS UNBOUNDED PRECEDING)) AS BIGINT) END AS cum_qty
  FROM manual_grid)"""

MANUAL_FORECAST_LOAD_SQL = f"WITH {MANUAL_CTE} SELECT * FROM manual"

COMBINED_CTE = f"""{FORECAST_CTE},{MANUAL_CTE},
combined AS (
  SELECT 'system' AS source, CAST(NULL AS BIGINT) AS line_id, sku, site, month, qty, cum_qty FROM forecast
  UNION ALL
  SELECT 'manual', line_id, sku, site, month, qty, cum_qty FROM manual)"""

COMBINED_FORECAST_SQL = f"WITH {COMBINED_CTE} SELECT * FROM combined"

SKU_MAP_LOAD_SQL = "SELECT sku, p_sku, ratio FROM sku_links WHERE p_sku IS NOT NULL"

PACK_CTE = f"""{FORECAST_CTE},
pack AS (
  SELECT f.sku, f.site, f.month, f.qty, f.cum_qty, m.ratio
  FROM forecast f LEFT JOIN (SELECT sku, ratio FROM sku_links WHERE p_sku IS NOT NULL) m ON m.sku = f.sku)"""

FORECAST_PACK_RATIO_SQL = f"WITH {PACK_CTE} SELECT * FROM pack"

SITE_MIX_SQL = f"""
WITH {PACK_CTE}
SELECT sku, site, qty, ratio,
       qty / CAST(nullif(sum(qty) OVER (PARTITION BY sku), 0) AS DOUBLE) AS country_ratio
FROM pack WHERE month = DATE '{P.ORDER_PERIOD}'
"""

PERIOD_DEMAND_SQL = f"""
WITH {FORECAST_CTE}
SELECT sku, CAST(sum(qty) AS BIGINT) AS period_qty, CAST(sum(cum_qty) AS BIGINT) AS period_cum
FROM forecast WHERE month = DATE '{P.ORDER_PERIOD}' GROUP BY sku
"""

SITE_RECODE_SQL = f"""
WITH {FORECAST_CTE}
SELECT sku, CASE WHEN site = 'US' THEN '{P.OWN_SHOP_LABEL}' ELSE site END AS site, month, qty, cum_qty FROM forecast
"""

