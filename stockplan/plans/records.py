"""Record jobs: order record conformance, order-plan records, typed and replaced tables,
and report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockplan.operators import ordering, validation
from stockplan.plans import params as P
from stockplan.plans.demand import sku_map_load
from stockplan.plans.ordering import order_plan_frame
from stockplan.plans.shortage import shortage_balance, shortage_report
from stockplan.session import job_path
from stockplan.sources import jdbc
from stockplan.sources.tables import read_table
from stockplan.sources.writers import read_report, read_tsv, write_report, write_table, write_tsv

JDBC_URL_CONF = "spark.stockplan.jdbc.url"


def order_records_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted order records conformed to the order template, written in one pass: valid
    records to ``valid=true`` (the order-record table), failing ones with their errors to
    ``valid=false`` (the quarantine). Read back whole."""
    conformed = validation.conform_orders(read_table(spark, folder, "order_records"), "payload", P.RECORDS_TODAY)
    target = job_path(spark, "tables", "order_records", folder)
    conformed.write.mode("overwrite").partitionBy("valid").parquet(target)
    return spark.read.schema(conformed.schema).parquet(target).select(*conformed.columns)


def order_plan_records(spark: SparkSession, folder: str) -> DataFrame:
    """The period order plan as dated order records with template defaults, written and read back."""
    target = job_path(spark, "tables", "order_plan_records", folder)
    write_table(validation.fill_order_defaults(order_plan_frame(spark, folder), P.RECORDS_TODAY), target)
    return spark.read.parquet(target)


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted orders compared with the order plan, per SKU and site."""
    received = read_table(spark, folder, "order_records").select("record_id", "received_at")
    submitted = order_records_conform(spark, folder).where("valid").join(received, "record_id")
    return ordering.reconcile_orders(submitted, order_plan_records(spark, folder))


def typed_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Column types the order-plan table is created with. When the session names a database
    (``spark.stockplan.jdbc.url``, plus ``spark.stockplan.jdbc.table``), the table is created
    with those types and every plan row is loaded."""
    plan = order_plan_frame(spark, folder)
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        jdbc.write_typed_table(plan, url, spark.conf.get("spark.stockplan.jdbc.table", "order_plan"))
    return jdbc.column_types(spark, plan.schema)


def table_replace_write(spark: SparkSession, folder: str) -> DataFrame:
    """The SKU-parent-ratio table replaced by the current map, read back."""
    target = job_path(spark, "tables", "sku_map", folder)
    write_table(sku_map_load(spark, folder), target)
    return spark.read.parquet(target)


BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("p_sku", T.StringType()),
        T.StructField("ssku", T.StringType()),
        T.StructField("storage", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("pred", T.LongType()),
        T.StructField("balance", T.LongType()),
        T.StructField("site", T.StringType()),
    ]
)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """The shortage balance exported as CSV with a header, one folder per site, read back."""
    target = job_path(spark, "reports", "shortage_balance", folder)
    write_report(shortage_balance(spark, folder), target, by=["site"])
    return read_report(spark, target, BALANCE_SCHEMA).select(
        "p_sku", "ssku", "site", "storage", "month", "pred", "balance"
    )


def shortage_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The watchlist shortage report as tab-separated text with a header, read back; nothing
    is written when the report is empty."""
    report = shortage_report(spark, folder)
    target = job_path(spark, "exports", "shortage_report", folder)
    if not write_tsv(report, target):
        return spark.createDataFrame([], report.schema)
    return read_tsv(spark, target, report.schema)
