"""Run a standard job from the command line and store its result as Parquet.

    python -m stockplan.run order_plan /data/tables /data/out/order_plan
    spark-submit --py-files stockplan.zip stockplan/run.py shortage_balance /data/tables /data/out/sb

The job reads ``<folder>/<table>.parquet`` inputs; the output folder is replaced.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stockplan.plans import demand, events, features, io, ordering, records, sales, shortage, stock

JOBS = {
    "snapshot_stock_read": stock.snapshot_stock_read,
    "sku_normalize": stock.sku_normalize,
    "site_label_map": stock.site_label_map,
    "sku_universe": stock.sku_universe,
    "stock_measures": stock.stock_measures,
    "stock_summary": stock.stock_summary,
    "domestic_stock": stock.domestic_stock,
    "domestic_once_by_value": stock.domestic_once_by_value,
    "stock_position": stock.stock_position,
    "stock_snapshot_trend": stock.stock_snapshot_trend,
    "forecast_horizon": demand.forecast_horizon,
    "forecast_load": demand.forecast_load,
    "manual_forecast_load": demand.manual_forecast_load,
    "combined_forecast": demand.combined_forecast,
    "sku_map_load": demand.sku_map_load,
    "forecast_pack_ratio": demand.forecast_pack_ratio,
    "site_mix": demand.site_mix,
    "period_demand": demand.period_demand,
    "site_recode": demand.site_recode,
    "shortage_balance": shortage.shortage_balance,
    "first_short_month": shortage.first_short_month,
    "shortage_report": shortage.shortage_report,
    "shortage_by_site_month": shortage.shortage_by_site_month,
    "order_plan": ordering.order_plan,
    "settled_sales_load": sales.settled_sales_load,
    "sku_daily_units": sales.sku_daily_units,
    "trailing_month_units": sales.trailing_month_units,
    "category_daily_units": sales.category_daily_units,
    "price_history": sales.price_history,
    "listing_average_price": sales.listing_average_price,
    "audit_missing_market_cap": sales.audit_missing_market_cap,
    "audit_unpriced_listings": sales.audit_unpriced_listings,
    "audit_zero_price_rows": sales.audit_zero_price_rows,
    "audit_zero_price_top": sales.audit_zero_price_top,
    "late_load_audit": sales.late_load_audit,
    "ordered_split": features.ordered_split,
    "training_set_split": features.training_set_split,
    "calendar_features": features.calendar_features,
    "category_best_row": features.category_best_row,
    "feature_correlations": features.feature_correlations,
    "forecast_rmspe": features.forecast_rmspe,
    "forecast_rmspe_log": features.forecast_rmspe_log,
    "forecast_accuracy_vs_sales": features.forecast_accuracy_vs_sales,
    "feature_range_check": features.feature_range_check,
    "category_one_hot": features.category_one_hot,
    "feature_vectors": features.feature_vectors,
    "promo_month_flag": features.promo_month_flag,
    "promo_uplift": features.promo_uplift,
    "sales_regressor": features.sales_regressor,
    "latest_drop_pick": io.latest_drop_pick,
    "drop_extract": io.drop_extract,
    "workbook_rows_decode": io.workbook_rows_decode,
    "stock_workbook_load": io.stock_workbook_load,
    "drop_to_inventory": io.drop_to_inventory,
    "order_records_conform": records.order_records_conform,
    "order_plan_records": records.order_plan_records,
    "typed_table_write": records.typed_table_write,
    "table_replace_write": records.table_replace_write,
    "report_export": records.report_export,
    "shortage_tsv_export": records.shortage_tsv_export,
    "message_publish": events.message_publish,
    "event_routing": events.event_routing,
    "module_latest_status": events.module_latest_status,
    "po_state_replay": events.po_state_replay,
    "message_subscribe_stream": events.message_subscribe_stream,
    "event_routing_stream": events.event_routing_stream,
    "module_latest_status_stream": events.module_latest_status_stream,
    "daily_units_stream": events.daily_units_stream,
    "po_state_stream": events.po_state_stream,
    "po_state_history": events.po_state_history,
    "po_strict_stream": events.po_strict_stream,
    "po_open_triggers": events.po_open_triggers,
    "po_state_notices": events.po_state_notices,
    "delivery_backfill": io.delivery_backfill,
    "order_reconciliation": records.order_reconciliation,
    "stock_transfer_plan": ordering.stock_transfer_plan,
    "daily_shortage_run": shortage.daily_shortage_run,
    "parent_order_rollup": ordering.parent_order_rollup,
    "stock_cover_days": stock.stock_cover_days,
    "seasonal_backtest": features.seasonal_backtest,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a stockplan job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", help="Parquet folder to replace with the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stockplan-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
