"""Order planning: how much to order per SKU, and how to split it over sites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions import nan_to_null
from stockplan.operators.tables import greatest_rows


def distinct_series(combined: DataFrame) -> DataFrame:
    """One row per forecast series (source, line_id, sku, site) with its months as a sorted
    array, keeping one of the series that are equal in source, sku, site and every month's
    values. A series holds one entry per month, so the collected arrays stay small."""
    series = combined.groupBy("source", "line_id", "sku", "site").agg(
        F.array_sort(F.collect_list(F.struct("month", "qty", "cum_qty"))).alias("values")
    )
    return series.select("source", "sku", "site", "values").distinct()


def order_plan(combined: DataFrame, position: DataFrame, period: dt.date) -> DataFrame:
    """Order quantity per SKU and site for one period.

    Each distinct series gives its period ``qty`` and ``cum_qty``, joined on (sku, site) to
    every matching stock position. Per SKU: ``predsum`` = Σ cum_qty, ``shortage`` = Σ qty −
    Σ storage_to_send (nulls as 0). ``pred_ratio`` = qty / predsum (null when 0),
    ``total_ordering`` = domestic_sum − shortage (negative means order that much), and
    ``site_ordering`` = total_ordering × pred_ratio. No clamping or rescaling.

    The per-SKU sums are windows over rows that are already one per series and stock
    match, so a SKU's group is bounded by its sites; a window computes the upstream once,
    where an aggregate joined back would run it twice.
    """
    series = distinct_series(combined)
    at_period = F.filter(F.col("values"), lambda v: v["month"] == F.lit(period))
    rows = series.select(
        "source",
        "sku",
        "site",
        F.element_at(at_period, 1)["qty"].alias("qty"),
        F.element_at(at_period, 1)["cum_qty"].alias("cum_qty"),
    )
    joined = rows.join(position.select("sku", "site", "storage_to_send", "domestic_sum"), ["sku", "site"], "left")
    by_sku = Window.partitionBy("sku")
    plan = joined.withColumns(
        {
            "predsum": F.sum("cum_qty").over(by_sku),
            "shortage": F.coalesce(F.sum("qty").over(by_sku), F.lit(0))
            - F.coalesce(F.sum("storage_to_send").over(by_sku), F.lit(0)),
        }
    )
    pred_ratio = F.try_divide(F.col("qty").cast("double"), F.col("predsum").cast("double"))
    total = F.col("domestic_sum") - F.col("shortage")
    return plan.select(
        "source",
        "sku",
        "site",
        "qty",
        "predsum",
        pred_ratio.alias("pred_ratio"),
        "storage_to_send",
        "domestic_sum",
        "shortage",
        total.alias("total_ordering"),
        (total * pred_ratio).alias("site_ordering"),
    )


def parent_rollup(plan: DataFrame, links: DataFrame) -> DataFrame:
    """What to order per parent SKU: ``skus`` planned, how many of them are ``unresolved``, and
    ``order_qty``, the needs of the others times their pack multiples.

    A SKU needs what its ``total_ordering`` lacks, counted once however many plan rows it has.
    Without ``links`` (``sku``, ``p_sku``, ``ratio``) it is its own parent, in packs of one. It is
    unresolved if its total is unknown or its links do not agree on one parent and one ratio.
    """
    needs = plan.groupBy("sku").agg(F.max("total_ordering").alias("total"))
    ratio = nan_to_null(F.col("ratio"))
    pairs = links.where(F.col("sku").isNotNull()).groupBy("sku", "p_sku").agg(F.min(ratio).alias("low"), F.max(ratio).alias("high"))
    by_sku = Window.partitionBy("sku")  # one row for each parent of a SKU
    pairs = pairs.select(
        "sku",
        "p_sku",
        F.count(F.lit(1)).over(by_sku).alias("parents"),
        F.min("low").over(by_sku).alias("low"),
        F.max("high").over(by_sku).alias("high"),
    )
    agreed = (F.col("parents") == 1) & F.col("low").isNotNull() & (F.col("low") == F.col("high"))
    known = F.col("total").isNotNull() & (F.col("parents").isNull() | agreed)
    need = F.greatest(-F.col("total"), F.lit(0)) * F.coalesce("low", F.lit(1.0))
    return (
        needs.join(pairs, "sku", "left")
        .groupBy(F.coalesce("p_sku", "sku").alias("p_sku"))
        .agg(
            F.count(F.lit(1)).alias("skus"),
            F.count(F.when(~known, 1)).alias("unresolved"),
            F.coalesce(F.sum(F.when(known, need)), F.lit(0.0)).alias("order_qty"),
        )
    )


def reconcile_orders(submitted: DataFrame, planned: DataFrame) -> DataFrame:
    """What was ordered next to what was planned, per ``sku`` and ``site`` as written.

    Of the ``submitted`` records (with ``record_id``, ``received_at`` and ``site_ordering``) of a
    pair only the last counts; the ``planned`` quantities of a pair add up. A missing side is null,
    and counts as 0 in ``difference``.
    """
    pair = ["sku", "site"]
    last = greatest_rows(submitted, pair, F.col("received_at"), [F.col("record_id").desc()])
    none = F.lit(None).cast("long")
    sides = last.select(*pair, "record_id", F.col("site_ordering").alias("submitted"), none.alias("planned")).unionByName(
        planned.groupBy(*pair).agg(F.sum("site_ordering").alias("planned")).select(
            *pair, none.alias("record_id"), none.alias("submitted"), "planned"
        )
    )
    both = sides.groupBy(*pair).agg(*[F.max(c).alias(c) for c in ("record_id", "submitted", "planned")])
    return both.withColumn("difference", F.coalesce("submitted", F.lit(0)) - F.coalesce("planned", F.lit(0)))


def plan_transfers(balances: DataFrame) -> DataFrame:
    """Which site sends how much to which short site, per ``p_sku``, given each site's ``balance``.

    The shortest site is served first, by the site with the greatest surplus first. Laid end to
    end in these orders, shortages and surpluses are stretches of one line, and what a site sends
    to another is as much as their stretches overlap.
    """

    def stretches(rows: DataFrame, site: str) -> DataFrame:
        qty = F.abs("balance")
        before = Window.partitionBy("p_sku").orderBy(qty.desc(), "site").rowsBetween(Window.unboundedPreceding, 0)
        end = F.sum(qty).over(before)
        return rows.select("p_sku", F.col("site").alias(site), (end - qty).alias(f"{site}_low"), end.alias(f"{site}_high"))

    senders = stretches(balances.where("balance > 0"), "from_site")
    receivers = stretches(balances.where("balance < 0"), "to_site")
    overlap = F.least("from_site_high", "to_site_high") - F.greatest("from_site_low", "to_site_low")
    moves = senders.join(receivers, "p_sku").withColumn("qty", overlap.cast("long"))
    return moves.where("qty > 0").select("p_sku", "from_site", "to_site", "qty")
