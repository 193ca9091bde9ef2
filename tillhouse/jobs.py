"""Registry of CLI jobs. Each job takes a SparkSession and data paths and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.learning import forecast, recommendations, repeat_purchase, segments
from tillhouse.plans import (
    adhoc,
    affinity,
    approximate,
    audits,
    cleansing,
    customers,
    library,
    quality,
    reports,
)
from tillhouse.sources import product_files
from tillhouse.streaming import dedup, feed, live_pairs, live_reports, load, monitor
from tillhouse.warehouse import (
    admin,
    dimensions,
    drills,
    keys,
    loader,
    maintenance,
    quarantine,
    takeover,
)

JOBS: tuple[Callable[..., DataFrame], ...] = (
    admin.create_warehouse,
    takeover.import_warehouse,
    admin.compact_warehouse,
    admin.reset_warehouse,
    drills.warehouse_setup,
    drills.stream_load_restart,
    drills.load_across_compaction,
    drills.keep_views_current,
    load.stream_load_csv,
    load.stream_load_new_warehouse,
    load.stream_load_existing_warehouse,
    load.load_with_live_kpis,
    loader.load_csv,
    loader.load_and_audit,
    loader.load_recovered_lines,
    product_files.read_product_files,
    product_files.check_product_file_headers,
    cleansing.clean_product_master,
    cleansing.clean_customer_master,
    cleansing.parse_feed_lines,
    feed.land_csv_folder,
    feed.stream_product_join,
    feed.stream_customer_lookup,
    feed.stream_quarantine,
    dedup.stream_dedup,
    dedup.stream_dedup_bounded_state,
    dimensions.merge_dim_customer,
    dimensions.merge_dim_product,
    dimensions.merge_dim_supplier,
    dimensions.merge_dim_store,
    dimensions.merge_dim_date,
    keys.assign_surrogate_keys,
    quarantine.replay_quarantined_lines,
    maintenance.remove_double_loaded_facts,
    maintenance.refresh_store_totals_from_feed,
    maintenance.export_sales_detail,
    library.run_report_library,
    *library.REPORTS.values(),
    reports.top_products_by_day_type_unsorted,
    reports.top_products_overall,
    reports.monthly_revenue,
    reports.kpi_snapshot,
    reports.recent_sales_snapshot,
    reports.feed_to_top_products,
    adhoc.run_sql,
    adhoc.store_quarter_profile,
    monitor.live_monitor_kpis,
    monitor.live_monitor_recent_sales,
    monitor.stream_approx_customers,
    live_reports.stream_daily_revenue,
    live_reports.stream_store_quarterly_sales,
    live_reports.stream_top_products,
    live_reports.stream_revenue_spikes,
    live_pairs.stream_product_pairs,
    audits.audit_warehouse_totals,
    audits.audit_csv,
    audits.audit_feed_outcomes,
    audits.audit_line_differences,
    audits.feed_repeat_report,
    quality.check_references,
    quality.check_unique_keys,
    quality.check_column_limits,
    quality.product_master_drift,
    quality.customer_master_drift,
    approximate.approx_unique_customers,
    approximate.approx_best_sellers,
    approximate.approx_order_value_quantiles,
    affinity.product_pair_rules,
    affinity.frequent_product_sets,
    affinity.product_affinity_groups,
    affinity.product_affinity_rank,
    customers.customer_rfm_scores,
    segments.learn_customer_segments,
    recommendations.learn_product_recommendations,
    forecast.learn_category_forecast,
    repeat_purchase.learn_repeat_purchase,
)
