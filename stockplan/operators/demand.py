"""Demand forecasts: horizon selection, consolidation, running totals, manual input,
pack ratios and site shares. Months are rows (long form); reports pivot them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions import key_string, map_site, nan_to_null, parse_month
from stockplan.operators.common import months_from


def forecast_horizon(lines: DataFrame, months: int = 6, first_col: int = 3, source: str = "system") -> DataFrame:
    """Cells of the first ``months`` month columns of a forecast sheet, by column position,
    in long form; the month comes from the column label, NaN quantities become null."""
    return lines.where(
        (F.col("source") == source) & F.col("col_idx").between(first_col, first_col + months - 1)
    ).select(
        "cell_id",
        "line_id",
        "sku",
        "site_label",
        parse_month(F.col("month")).alias("month"),
        nan_to_null(F.col("qty")).alias("qty"),
    )


def select_horizon(wide: DataFrame, months: int = 6, skip: int = 1) -> DataFrame:
    """A wide forecast sheet (SKU, site label, ``skip`` ignored columns, then one column per
    ``yyyyMM`` month) cut to its first ``months`` month columns by position and unpivoted
    to ``(sku, site_label, month, qty)``; null quantities stay as rows."""
    cols = wide.columns
    month_cols = cols[2 + skip : 2 + skip + months]
    base = wide.select(
        F.col(cols[0]).cast("string").alias("sku"),
        F.col(cols[1]).cast("string").alias("site_label"),
        *[F.col(c).cast("double").alias(c) for c in month_cols],
    )
    long = base.unpivot(["sku", "site_label"], month_cols, "label", "qty")
    return long.select("sku", "site_label", parse_month(F.col("label")).alias("month"), nan_to_null(F.col("qty")).alias("qty"))


def _running(parts: list) -> list:
    """Running sums of a list of Column expressions, added left to right."""
    out, acc = [], None
    for p in parts:
        acc = p if acc is None else acc + p
        out.append(acc)
    return out


def consolidate_forecast(
    horizon: DataFrame,
    aliases: Sequence[tuple[str, str]],
    start: dt.date,
    months: int = 6,
) -> DataFrame:
    """Monthly (``qty``) and cumulative (``cum_qty``) demand per SKU and mapped site, for every
    month of the horizon. Sums are taken over all lines, nulls skipped; totals accumulate
    fractions first and are truncated toward zero afterwards (30.5 + 30.5 gives 30, 30 and
    a running total of 61).

    One aggregation keyed on (sku, site) produces all months as columns (combined map-side),
    running totals are column arithmetic, and an explode returns to long form: a single
    shuffle and no window.
    """
    month_list = months_from(start, months)
    cells = horizon.where(F.col("month").isNotNull()).select(
        key_string(F.col("sku")).alias("sku"),
        map_site(F.col("site_label"), aliases).alias("site"),
        "month",
        "qty",
    )
    sums = cells.groupBy("sku", "site").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("month") == F.lit(m), F.col("qty"))), F.lit(0.0)).alias(f"_s{i}")
            for i, m in enumerate(month_list)
        ]
    )
    parts = [F.col(f"_s{i}") for i in range(months)]
    cums = _running(parts)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("month"),
                parts[i].cast("long").alias("qty"),
                cums[i].cast("long").alias("cum_qty"),
            )
            for i, m in enumerate(month_list)
        ]
    )
    return sums.select("sku", "site", F.inline(rows))


def manual_forecast(
    lines: DataFrame,
    start: dt.date,
    months: int = 8,
    first_col: int = 2,
    cum_months: int = 6,
    source: str = "manual",
) -> DataFrame:
    """Hand-entered forecast, one row per sheet line and month, months taken by column
    position. ``qty`` is the cell with null and NaN as 0, truncated; ``cum_qty`` is the line's
    running total over the first ``cum_months`` months (truncated after summing), null after.
    Sites are kept as written and lines are never merged."""
    month_list = months_from(start, months)
    cells = lines.where(F.col("source") == source).select(
        "line_id",
        key_string(F.col("sku")).alias("sku"),
        F.col("site_label").alias("site"),
        "col_idx",
        nan_to_null(F.col("qty")).alias("qty"),
    )
    wide = cells.groupBy("line_id", "sku", "site").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("col_idx") == first_col + i, F.col("qty"))), F.lit(0.0)).alias(f"_q{i}")
            for i in range(months)
        ]
    )
    parts = [F.col(f"_q{i}") for i in range(months)]
    cums = _running(parts[:cum_months])
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("month"),
                parts[i].cast("long").alias("qty"),
                (cums[i].cast("long") if i < cum_months else F.lit(None).cast("long")).alias("cum_qty"),
            )
            for i, m in enumerate(month_list)
        ]
    )
    return wide.select("line_id", "sku", "site", F.inline(rows))


def combine_forecasts(system: DataFrame, manual: DataFrame) -> DataFrame:
    """Stack the consolidated and the manual forecast, tagged by source; overlapping keys are
    neither summed nor deduplicated."""
    cols = ["sku", "site", "month", "qty", "cum_qty"]
    return system.select(
        F.lit("system").alias("source"), F.lit(None).cast("long").alias("line_id"), *cols
    ).unionByName(manual.select(F.lit("manual").alias("source"), F.col("line_id").cast("long"), *cols))


def load_sku_map(links: DataFrame) -> DataFrame:
    """SKU to parent and pack multiple, for entries that have a parent; repeats are kept."""
    return links.where(F.col("p_sku").isNotNull()).select("sku", "p_sku", "ratio")


def attach_pack_ratio(forecast: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Left join of the pack multiple on exact SKU text; k map rows give k output rows. The
    ratio is carried, never multiplied in."""
    return forecast.join(sku_map.select("sku", "ratio"), "sku", "left")


def site_mix(with_ratio: DataFrame, period: dt.date) -> DataFrame:
    """Period forecast with each site's share of the SKU's period demand (null when that
    demand is 0); shares add up to 1 per SKU otherwise. The forecast is already one row
    per SKU, site and map entry, so the per-SKU window is bounded by the site count."""
    p = with_ratio.where(F.col("month") == F.lit(period))
    p = p.withColumn("_sku_qty", F.sum("qty").over(Window.partitionBy("sku")))
    return p.select(
        "sku",
        "site",
        "qty",
        "ratio",
        F.try_divide(F.col("qty").cast("double"), F.col("_sku_qty").cast("double")).alias("country_ratio"),
    )


def period_demand(forecast: DataFrame, period: dt.date) -> DataFrame:
    """Per SKU, the period month's demand and running demand, summed over sites."""
    return (
        forecast.where(F.col("month") == F.lit(period))
        .groupBy("sku")
        .agg(F.sum("qty").alias("period_qty"), F.sum("cum_qty").alias("period_cum"))
    )


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact values of one column; every other value stays."""
    return df.replace(dict(mapping), subset=[col])


# The columns of a forecast sheet before its months.
FORECAST_SHEET_COLUMNS = ("line", "sku", "site")


def forecast_sheet_cells(rows: DataFrame) -> DataFrame:
    """One row per forecast cell of decoded workbook rows (``path``, ``sheet_idx``, ``row_idx``,
    ``cells``): ``file_type``, ``line_id``, ``sku``, ``site_label``, ``col_idx``, ``month`` and ``qty``.

    Row 0 of each sheet names the columns: line, SKU and site, then months. An empty cell is no
    forecast; one that holds no number has a null ``qty``. Texts stay as they are.
    """
    fixed = len(FORECAST_SHEET_COLUMNS)
    header = rows.where("row_idx = 0").select("path", "sheet_idx", F.col("cells").alias("header"))
    lines = rows.where("row_idx > 0").join(header, ["path", "sheet_idx"])
    cells = lines.select("path", "header", "cells", F.posexplode(F.slice("cells", fixed + 1, F.size("cells"))).alias("col_idx", "value"))
    qty = F.col("value").try_cast("double")
    return cells.where("value IS NOT NULL").select(
        F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("file_type"),
        F.get("cells", F.lit(0)).cast("long").alias("line_id"),
        F.get("cells", F.lit(1)).alias("sku"),
        F.get("cells", F.lit(2)).alias("site_label"),
        "col_idx",
        F.get("header", F.col("col_idx") + fixed).alias("month"),
        F.when(~F.isnan(qty), qty).alias("qty"),
    )
