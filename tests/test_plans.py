"""Physical plans: the core jobs stay on the JVM (no Python evaluation), never run a window
or sort over fact rows in a single partition, and push filters and column lists into
the Parquet scans."""

from __future__ import annotations

import pytest

from stockplan.plans import ordering, sales, stock

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain('formatted')`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job", [stock.stock_summary, ordering.order_plan_frame, stock.domestic_stock]
)
def test_core_jobs_have_no_python_and_no_single_partition_window(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(sales.settled_sales_load(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(date), EqualTo(country,US), LessThan(date,2021-06-28)]" in plan
    assert "ReadSchema: struct<sku:string,country:string,date:date,units_ordered:bigint>" in plan


def test_snapshot_filter_is_pushed(spark, data_root):
    plan = _plan(stock.stock_summary(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(snapshot_date,2021-05-17)" in plan
