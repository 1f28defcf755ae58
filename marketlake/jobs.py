"""Registry of the library's jobs and a command line to run one.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the
delivered tables as ``<name>.parquet``; jobs that write (lake loads,
reports, exports) place their output under the session's checkpoint folder
unless given explicit paths through their Python functions.

Usage::

    python -m marketlake.jobs <job> <source_dir> [--arg name=value ...] [--show N]
                              [--output PATH]

``--arg`` passes keyword arguments to the job, for example ``n=10`` or
``run_date=2022-07-31``; integers and decimals are converted.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import (baskets, capacity, catalog, cube, customers, documents, exports, gate, geo,
                              history, ingest, invoices, iprange, journeys, merge, models, orders, recommend,
                              reports, sales, sql_reports, stored_sales, traffic, visitors, weblog)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "popular_devices": reports.run_popular_devices,
    "popular_devices_by_label": reports.run_popular_devices_by_label,
    "popular_products": reports.run_popular_products,
    "popular_products_by_customer": reports.run_popular_products_by_customer,
    "monthly_sales": reports.run_monthly_sales,
    "monthly_sales_backfill": reports.run_monthly_sales_backfill,
    "b2b_ingest": ingest.run_b2b_ingest,
    "ip2geo_ingest": ingest.run_ip2geo_ingest,
    "create_lake_tables": ingest.run_create_lake_tables,
    "null_violations": ingest.run_null_violations,
    "duplicate_keys": ingest.run_duplicate_keys,
    "quality_gate": gate.run_quality_gate,
    "referential_orphans": ingest.run_referential_orphans,
    "order_line_quarantine": ingest.run_order_line_quarantine,
    "order_csv_export": exports.run_order_csv_export,
    "order_documents": documents.run_order_documents,
    "jdbc_table_roundtrip": exports.run_jdbc_table_roundtrip,
    "csv_folder_load": ingest.run_csv_folder_load,
    "weblog_ingest": weblog.run_weblog_ingest,
    "weblog_ingest_files": weblog.run_weblog_ingest_files,
    "weblog_quarantine_report": weblog.run_weblog_quarantine_report,
    "log_field_split": weblog.run_log_field_split,
    "ipv4_to_number": traffic.run_ipv4_to_number,
    "device_classification": traffic.run_device_classification,
    "hourly_requests": traffic.run_hourly_requests,
    "approx_distinct_ips_daily": traffic.run_approx_distinct_ips_daily,
    "daily_status_summary": traffic.run_daily_status_summary,
    "error_rate_by_path": traffic.run_error_rate_by_path,
    "top_paths": traffic.run_top_paths,
    "top_client_ips": traffic.run_top_client_ips,
    "heavy_hitter_routes": traffic.run_heavy_hitter_routes,
    "late_log_lines": traffic.run_late_log_lines,
    "new_vs_returning_ips": traffic.run_new_vs_returning_ips,
    "visitor_sessions": traffic.run_visitor_sessions,
    "session_summary_daily": traffic.run_session_summary_daily,
    "checkout_funnel": traffic.run_checkout_funnel,
    "bot_traffic": traffic.run_bot_traffic,
    "user_ip_components": traffic.run_user_ip_components,
    "access_log_export": traffic.run_access_log_export,
    "weblog_exact_duplicates": traffic.run_weblog_exact_duplicates,
    "logins_by_country": geo.run_logins_by_country,
    "top_login_country": geo.run_top_login_country,
    "approx_login_ips_by_country": geo.run_approx_login_ips_by_country,
    "request_geolocation": geo.run_request_geolocation,
    "unmatched_request_ips": geo.run_unmatched_request_ips,
    "requests_by_country_daily": geo.run_requests_by_country_daily,
    "device_mix_by_country": geo.run_device_mix_by_country,
    "country_conversion": geo.run_country_conversion,
    "ip_range_validation": iprange.run_ip_range_validation,
    "ip_range_merge_adjacent": iprange.run_ip_range_merge_adjacent,
    "ip_space_by_country": iprange.run_ip_space_by_country,
    "order_totals": orders.run_order_totals,
    "order_total_reconciliation": orders.run_order_total_reconciliation,
    "order_status_summary": orders.run_order_status_summary,
    "revenue_by_country_month": orders.run_revenue_by_country_month,
    "running_revenue_by_country": orders.run_running_revenue_by_country,
    "customer_lifetime_value": orders.run_customer_lifetime_value,
    "customer_order_gaps": orders.run_customer_order_gaps,
    "cohort_retention": orders.run_cohort_retention,
    "customer_rfm_segments": orders.run_customer_rfm_segments,
    "customers_without_orders": orders.run_customers_without_orders,
    "repeat_purchase_rate": orders.run_repeat_purchase_rate,
    "approx_order_total_quantiles": orders.run_approx_order_total_quantiles,
    "monthly_invoices": invoices.run_monthly_invoices,
    "price_order_lines": orders.run_price_order_lines,
    "order_line_total_mismatch": orders.run_order_line_total_mismatch,
    "customer_purchases": sales.run_customer_purchases,
    "product_rank_by_country": sales.run_product_rank_by_country,
    "sales_rollup_country_product": sales.run_sales_rollup_country_product,
    "bucketed_sales": stored_sales.run_bucketed_sales,
    "revenue_by_product_month": sales.run_revenue_by_product_month,
    "supplier_revenue": sales.run_supplier_revenue,
    "country_name_conformance": customers.run_country_name_conformance,
    "customer_dedup": customers.run_customer_dedup,
    "customer_kmeans_segments": models.run_customer_kmeans_segments,
    "basket_pairs": baskets.run_basket_pairs,
    "frequent_itemsets": baskets.run_frequent_itemsets,
    "association_rules": baskets.run_association_rules,
    "monthly_demand_forecast": models.run_monthly_demand_forecast,
    "customer_history": history.run_customer_history,
    "order_buyer_at_purchase": history.run_order_buyer_at_purchase,
    "visitor_flow": journeys.run_visitor_flow,
    "product_views_and_sales": journeys.run_product_views_and_sales,
    "login_country_jumps": journeys.run_login_country_jumps,
    "product_recommendations": recommend.run_product_recommendations,
    "sql_report": sql_reports.run_sql_report,
    "table_profile": ingest.run_table_profile,
    "table_diff": merge.run_table_diff,
    "active_visitors": visitors.run_active_visitors,
    "peak_visitors": capacity.run_peak_visitors,
    "traffic_anomalies": capacity.run_traffic_anomalies,
    "sales_cube": cube.run_sales_cube,
    "products_never_sold": catalog.run_products_never_sold,
    "inventory_stock_value": catalog.run_inventory_stock_value,
    "price_deviation": catalog.run_price_deviation,
    "multi_price_products": catalog.run_multi_price_products,
    "stock_cover": catalog.run_stock_cover,
}


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def parse_job_args(pairs: list[str]) -> dict:
    """``["n=10", "run_date=2022-07-31"]`` -> ``{"n": 10, "run_date": "2022-07-31"}``."""
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise ValueError(f"expected NAME=VALUE, got {pair!r}")
        out[name.strip()] = _value(value.strip())
    return out


def main(argv: list[str] | None = None) -> None:
    from marketlake.session import build_session

    parser = argparse.ArgumentParser(description="Run one marketlake job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding the delivered <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="also write the result here as Parquet")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword argument for the job (repeatable)")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"marketlake-{args.job}")
    result = JOBS[args.job](spark, args.source_dir, **parse_job_args(args.arg))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
