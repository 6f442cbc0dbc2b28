"""Warehouse stock: subtotal removal, stock measures, site pools and domestic stock."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.functions import map_site, normalize_sku, row_sum, strict_sum
from stockplan.operators.tables import greatest_rows

SUBTOTAL_MARKER = "汇总"  # warehouse label of subtotal rows in the stock reports


def drop_subtotals(df: DataFrame, col: str = "sto_name", marker: str = SUBTOTAL_MARKER) -> DataFrame:
    """Remove subtotal rows; rows whose label is null stay."""
    return df.where(~F.col(col).eqNullSafe(marker))


def with_stock_measures(df: DataFrame) -> DataFrame:
    """Add ``storage_to_send`` (prepared + overseas) and ``storage_sum`` (all five quantities).
    Each is null when any operand is null."""
    return df.withColumns(
        {
            "storage_to_send": strict_sum([F.col("stockup"), F.col("oversea_storage")]),
            "storage_sum": strict_sum(
                [F.col(c) for c in ("stockup", "oversea_storage", "sz_storage", "in_factory", "qc")]
            ),
        }
    )


def stock_measures(stock: DataFrame, marker: str = SUBTOTAL_MARKER) -> DataFrame:
    """Stock lines without subtotal rows, with both stock measures added."""
    return with_stock_measures(drop_subtotals(stock, "sto_name", marker))


def read_snapshot(stock: DataFrame, as_of) -> DataFrame:
    """Stock lines of one snapshot date; the filter reaches the Parquet scan."""
    return stock.where(F.col("snapshot_date") == F.lit(as_of))


def sku_universe(stock: DataFrame, prefixes=(), suffixes=(), tokens=()) -> DataFrame:
    """Distinct normalised parent SKUs over rows with a parent."""
    return (
        stock.where(F.col("p_sku").isNotNull())
        .select(normalize_sku(F.col("p_sku"), prefixes, suffixes, tokens).alias("sku"))
        .distinct()
    )


def stock_summary(
    measures: DataFrame,
    aliases: Sequence[tuple[str, str]],
    prefixes=(),
    suffixes=(),
    tokens=(),
) -> DataFrame:
    """One row per (ssku, p_sku, site) with ``storage``, the parent's whole shippable pool at
    that site (every sibling carries the full pool, so never sum it across siblings).

    Pools and key triples are both aggregations, each combined map-side before the shuffle,
    then joined on (p_sku, site); no single task sees all rows of a hot parent.
    """
    rows = measures.select(
        "ssku",
        normalize_sku(F.col("p_sku"), prefixes, suffixes, tokens).alias("p_sku"),
        map_site(F.col("sto_name"), aliases).alias("site"),
        "storage_to_send",
    ).where(F.col("p_sku").isNotNull() & F.col("site").isNotNull())
    pools = rows.groupBy("p_sku", "site").agg(
        F.coalesce(F.sum("storage_to_send"), F.lit(0)).cast("long").alias("storage")
    )
    keys = rows.where(F.col("ssku").isNotNull()).select("ssku", "p_sku", "site").distinct()
    return keys.join(pools, ["p_sku", "site"]).select("ssku", "p_sku", "site", "storage")


def _first_non_null(col: str, order: str = "row_ord"):
    """Value of ``col`` on the earliest row (by ``order``) where it is not null."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def domestic_stock(measures: DataFrame, prefixes=(), suffixes=(), tokens=(), order: str = "row_ord") -> DataFrame:
    """Per selling SKU: the first non-null unallocated, on-order and inspection quantities,
    each found on its own, added with a missing one as 0; plus the SKU's first parent,
    normalised, and its position (smallest ``order``)."""
    rows = measures.where(F.col("ssku").isNotNull())
    parents = greatest_rows(rows.where(F.col("p_sku").isNotNull()), "ssku", -F.col(order))
    agg = (
        rows.groupBy("ssku")
        .agg(
            _first_non_null("sz_storage", order).alias("sz_first"),
            _first_non_null("in_factory", order).alias("in_factory_first"),
            _first_non_null("qc", order).alias("qc_first"),
            F.min(order).alias("position"),
        )
        .join(parents.select("ssku", F.col("p_sku").alias("p_raw")), "ssku", "left")
    )
    return agg.select(
        "ssku",
        normalize_sku(F.col("p_raw"), prefixes, suffixes, tokens).alias("p_sku"),
        row_sum([F.col("sz_first"), F.col("in_factory_first"), F.col("qc_first")]).cast("long").alias("domestic_sum"),
        "position",
    )


def count_once_by_value(df: DataFrame, value: str, position: str, name: str) -> DataFrame:
    """Keep ``value`` on the row with the smallest ``position`` among rows holding the same
    value, and put 0 on every later row with an equal value (the value-keyed rule)."""
    from stockplan.operators.tables import count_once

    return count_once(df, value, [value], position, name)


def stock_position(summary: DataFrame, domestic: DataFrame) -> DataFrame:
    """Site pools with the SKU's domestic stock, attached only on rows of its first parent."""
    dom = domestic.select("ssku", "p_sku", "domestic_sum")
    return summary.join(dom, ["ssku", "p_sku"], "left").select(
        F.col("ssku").alias("sku"),
        "p_sku",
        "site",
        F.col("storage").alias("storage_to_send"),
        "domestic_sum",
    )


# Stock workbook headers, as typed in the daily report, and the columns they become.
STOCK_HEADERS = (
    ("SKUNo.", "ssku"),
    ("P_SKU", "p_sku"),
    ("仓库", "sto_name"),
    ("已备未发", "stockup"),
    ("海外库存", "oversea_storage"),
    ("SZ仓库存数量(除去已经备货)", "sz_storage"),
    ("工厂已下单的量", "in_factory"),
    ("暂收仓待检/不良", "qc"),
    ("周期", "period"),
    ("是否续卖", "resell"),
    ("等级", "grade"),
)
QUANTITIES = ("stockup", "oversea_storage", "sz_storage", "in_factory", "qc")
STOCK_TABLE_COLUMNS = (
    "path", "sheet", "row_idx", "ssku", "p_sku", "sto_name", *QUANTITIES, "period", "resell", "grade",
    "storage_to_send", "storage_sum",
)


def load_stock_workbook(rows: DataFrame, path: str = "path", marker: str = SUBTOTAL_MARKER) -> DataFrame:
    """Clean typed stock lines from decoded workbook rows.

    Only the sheets between the first (notes) and the last (totals) are read. The second
    physical row is the header, found by exact name after removing newlines; rows below
    it are data. Empty rows and subtotal rows go. Quantity cells that read as a number
    are truncated toward zero, others are null; SKU cells written as ``7030042.0`` lose the
    ``.0``; other text stays as stored.
    """
    from stockplan.functions import key_string
    from stockplan.sources.workbooks import all_null, promote_header

    sheets = rows.where((F.col("sheet_idx") > 0) & (F.col("sheet_idx") < F.col("sheet_count") - 1))
    if path != "path":
        sheets = sheets.withColumnRenamed(path, "path")
    named = promote_header(sheets, STOCK_HEADERS, header_row=1, keys=("path", "sheet_idx"))
    kept = drop_subtotals(named.where(~all_null(F.col("cells"))), "sto_name", marker)
    typed = kept.withColumns(
        {
            **{q: F.col(q).try_cast("double").try_cast("long") for q in QUANTITIES},
            "ssku": key_string(F.col("ssku")),
            "p_sku": key_string(F.col("p_sku")),
        }
    )
    return with_stock_measures(typed).select(*STOCK_TABLE_COLUMNS)


def stock_trend(measures: DataFrame, aliases: Sequence[tuple[str, str]], prefixes=(), suffixes=(), tokens=()) -> DataFrame:
    """Per normalised parent SKU and site, the pooled shippable stock of every snapshot and
    its change from the pair's previous snapshot (null for its first). Pools are aggregated
    first, so the window only orders a pair's few snapshots."""
    from pyspark.sql import Window

    rows = measures.select(
        "snapshot_date",
        normalize_sku(F.col("p_sku"), prefixes, suffixes, tokens).alias("p_sku"),
        map_site(F.col("sto_name"), aliases).alias("site"),
        "storage_to_send",
    ).where(F.col("p_sku").isNotNull() & F.col("site").isNotNull())
    pools = rows.groupBy("p_sku", "site", "snapshot_date").agg(
        F.coalesce(F.sum("storage_to_send"), F.lit(0)).cast("long").alias("storage")
    )
    prev = F.lag("storage").over(Window.partitionBy("p_sku", "site").orderBy("snapshot_date"))
    return pools.withColumn("change", F.col("storage") - prev)


def stock_cover(summary: DataFrame, listings: DataFrame, as_of: dt.date, lag_days: int, months: int = 1) -> DataFrame:
    """Per parent SKU and site of :func:`stock_summary`: how many days its pool lasts at the pace
    of the last ``months`` before ``as_of``. The last ``lag_days``, whose sales are still being
    loaded, do not count. ``cover_days`` is null without sales."""
    since, until = F.add_months(F.lit(as_of), -months), F.date_sub(F.lit(as_of), lag_days)
    recent = listings.where((F.col("date") > since) & (F.col("date") < until))
    sold = recent.groupBy(F.col("sku").alias("ssku"), F.col("country").alias("site")).agg(F.sum("units_ordered").alias("units"))
    pools = summary.join(sold, ["ssku", "site"], "left").groupBy("p_sku", "site").agg(
        F.max("storage").alias("storage"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units")
    )
    days = F.datediff(until, since) - 1
    return pools.withColumn("cover_days", F.when(F.col("units") > 0, F.col("storage") * days / F.col("units")))
