"""Check every plan with an exact result against its reference SQL query."""

import json

import pytest

from tallymill.operators import joins
from tallymill.plans import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    counter,
    counter_sql,
    files,
    files_sql,
    models,
    rules,
    rules_sql,
    sales,
    sales_sql,
    text,
    text_sql,
)
from tallymill.plans.catalog import get_all_plans
from tests.support import assert_matches_sql, read_exported_text, fetch_sql_rows

SQL_BY_QUERY = {
    sales.daily_city_sales: sales_sql.DAILY_CITY_SALES,
    sales.daily_city_sales_whole_orders: sales_sql.DAILY_CITY_SALES_OF_WHOLE_ORDERS,
    sales.orders_clean: sales_sql.CLEAN_ORDERS,
    sales.order_item_lines: sales_sql.PAID_LINES,
    sales.rejects_items_export: sales_sql.REJECTED_LINES,
    sales.daily_summary_export: sales_sql.SUMMARY_LINES,
    sales.sales_job_from_uploads: sales_sql.DAILY_CITY_SALES_OF_UPLOADS,
    sales.sales_database_publish: sales_sql.CLEAN_ORDERS,
    sales.report_equivalence_check: sales_sql.RULE_DISAGREEMENTS,
    sales.late_data_restatement: sales_sql.RESTATED_GROUPS,
    sales.customer_delivery_merge: sales_sql.MERGED_CUSTOMERS,
    files.order_json_load: files_sql.UPLOADED_LINES,
    files.order_file_validation: files_sql.ORDER_FILE_STATUS,
    files.order_json_schema_inference: files_sql.ORDER_FIELD_KINDS,
    files.customer_history: files_sql.CUSTOMER_VERSIONS,
    files.customer_csv_load: files_sql.LOADED_CUSTOMERS,
    files.refund_csv_load: files_sql.LOADED_REFUNDS,
    files.csv_type_drift: files_sql.COLUMN_TYPE_DRIFT,
    files.order_archive_table: files_sql.ARCHIVED_ORDERS,
    audits.sales_stage_counts: audits_sql.STAGE_COUNTS,
    audits.order_outcomes: audits_sql.ORDER_OUTCOMES,
    audits.revenue_reconciliation: audits_sql.REVENUE_BUCKETS,
    audits.missing_order_days: audits_sql.RECORDS_PER_FILE_DATE,
    audits.late_order_arrivals: audits_sql.LATE_ARRIVALS,
    audits.distinct_order_records: audits_sql.DISTINCT_VERSIONS,
    audits.orders_keep_first: audits_sql.FIRST_COPIES,
    audits.order_copy_numbers: audits_sql.NUMBERED_COPIES,
    audits.duplicate_order_conflicts: audits_sql.ORDER_CONFLICTS,
    audits.duplicate_customer_impact: audits_sql.REPEATED_CUSTOMERS,
    audits.resubmitted_orders: audits_sql.RESUBMISSIONS,
    audits.unreported_refunds: audits_sql.UNREPORTED_REFUNDS,
    audits.over_refunded_orders: audits_sql.OVER_REFUNDED_ORDERS,
    audits.input_quality_profile: audits_sql.QUALITY_PROFILE,
    audits.suspect_prices: audits_sql.SUSPECT_PRICES,
    audits.payment_status_normalize: audits_sql.NORMALIZED_STATUSES,
    audits.city_spelling_groups: audits_sql.CITY_SPELLINGS,
    analytics.money_ledger: analytics_sql.MONEY_LEDGER,
    analytics.order_net_revenue: analytics_sql.NET_BY_ORDER,
    analytics.refund_totals_by_order: analytics_sql.REFUND_TOTALS,
    analytics.refund_amount_lists: analytics_sql.REFUND_LISTS,
    analytics.daily_cash_flow: analytics_sql.CASH_FLOW,
    analytics.monthly_sales_subtotals: analytics_sql.MONTHLY_SUBTOTALS,
    analytics.city_revenue_trend: analytics_sql.CITY_TREND,
    analytics.local_records_lookup: analytics_sql.RECORDS_BY_TEAM,
    analytics.orders_customers_full_join: analytics_sql.ORDERS_AND_CUSTOMERS,
    analytics.customer_value: analytics_sql.CUSTOMER_VALUE,
    analytics.weekly_customer_retention: analytics_sql.WEEKLY_RETENTION,
    analytics.top_skus_by_city: analytics_sql.TOP_ARTICLES_BY_CITY,
    analytics.sku_revenue_classes: analytics_sql.REVENUE_CLASSES,
    analytics.sku_refund_allocation: analytics_sql.NET_BY_ARTICLE,
    analytics.sku_pairs: analytics_sql.ARTICLE_PAIRS,
    analytics.frequent_sku_sets: analytics_sql.FREQUENT_ARTICLE_SETS,
    analytics.sku_bundles: analytics_sql.ARTICLE_BUNDLES,
    counter.revenue_by_city: counter_sql.REVENUE_BY_CITY,
    counter.large_counter_sales: counter_sql.LARGE_SALES,
    counter.counter_sales_totals: counter_sql.CONTROL_TOTALS,
    counter.counter_sales_sorted: counter_sql.SALES_BY_REVENUE,
    counter.counter_sales_union_by_name: counter_sql.SALES_AND_COPY,
    counter.counter_sales_intersection: counter_sql.UNCHANGED_SALES,
    counter.schema_diff: counter_sql.SCHEMA_DIFFERENCES,
    counter.table_diff: counter_sql.ROW_DIFFERENCES,
    text.word_count_unicode: text_sql.UNICODE_WORD_COUNTS,
    text.word_count_comparison: text_sql.WORD_COUNT_DISAGREEMENTS,
    text.upper_lines_preview: text_sql.UPPER_CASE_PREVIEW,
    text.text_folder_export: text_sql.EXPORTED_LINES,
    rules.customers_custom_rule: rules_sql.CUSTOMERS_WITH_FLAGS,
    rules.custom_rule_chain: rules_sql.PIECE_LENGTHS_BY_PARITY,
}


@pytest.mark.parametrize("plan", SQL_BY_QUERY, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, mixed_dir, plan):
    assert_matches_sql(plan(spark, mixed_dir), mixed_dir, SQL_BY_QUERY[plan])


@pytest.mark.parametrize(
    "plan",
    [
        sales.orders_clean,
        files.csv_type_drift,
        audits.unreported_refunds,
        audits.order_copy_numbers,
        audits.suspect_prices,
        analytics.orders_customers_full_join,
        analytics.sku_revenue_classes,
        analytics.sku_pairs,
        counter.counter_sales_sorted,
    ],
    ids=lambda plan: plan.__name__,
)
def test_skew_handling_and_range_partitioning_preserve_results(
    spark, mixed_dir, as_if_large, monkeypatch, plan
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    assert_matches_sql(plan(spark, mixed_dir), mixed_dir, SQL_BY_QUERY[plan])


def test_table_diff_writes_verdict_with_both_row_counts(spark, mixed_dir, tmp_path):
    counter.table_diff(spark, mixed_dir, output_dir=str(tmp_path))
    verdict = json.loads(read_exported_text(tmp_path / "verdict"))
    row_counts_sql = (
        "SELECT (SELECT count(*) FROM counter_sales), count(*) FROM counter_sales_copy"
    )
    assert [(verdict["left_rows"], verdict["right_rows"])] == fetch_sql_rows(
        mixed_dir, row_counts_sql
    )
    assert verdict["passed"] is False


def test_only_approximate_and_model_plans_lack_reference_sql():
    for name, plan in get_all_plans().items():
        is_exact = not name.startswith("approx_") and plan.__module__ != models.__name__
        assert (plan in SQL_BY_QUERY) == is_exact, name
