"""Revenue, customer and product reports."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import articles, customers, revenue
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.allocation import net_by_article
from tallymill.sales.inputs import SalesInputs
from tallymill.sales.refunds import collect_refund_amounts, compute_refund_totals
from tallymill.sales.report import build_daily_report
from tallymill.sources.records import from_records
from tallymill.sources.tables import read_table

CHANNEL_TEAMS = (
    ("web", "digital"),
    ("app", "digital"),
    ("shop", "retail"),
    ("reseller", "indirect"),
    ("kiosk", "trial"),
)


def money_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all sales lines and refunds into one transaction ledger."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return revenue.build_transaction_ledger(inputs.records, inputs.refunds)


def order_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count, gross revenue, refunds and net revenue of each paid order."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return revenue.net_revenue_by_order(inputs.records, inputs.refunds)


def refund_totals_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the refunds of each order, and count those with an unparseable amount."""
    return decimals_to_doubles(
        compute_refund_totals(read_table(spark, data_dir, "refund_records"))
    )


def refund_amount_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the refund amounts of each order, with their sum."""
    return collect_refund_amounts(read_table(spark, data_dir, "refund_records"))


def daily_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cash flow, attributing each refund to its refund date."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return revenue.compute_daily_cash_flow(inputs.records, inputs.refunds)


def monthly_sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, with subtotals by city and by channel."""
    return revenue.compute_monthly_rollup(*SalesInputs.from_tables(spark, data_dir))


def city_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net revenue per city, with month-to-date and rolling seven-day totals."""
    return revenue.compute_city_revenue_trend(
        build_daily_report(*SalesInputs.from_tables(spark, data_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of order value per channel."""
    return revenue.estimate_order_value_quantiles(
        read_table(spark, data_dir, "order_records")
    )


def local_records_lookup(
    spark: SparkSession, data_dir: str, teams: Iterable[Any] = CHANNEL_TEAMS
) -> DataFrame:
    """Count order records by team, given (channel, team) records as tuples or mappings."""
    lookup_df = from_records(spark, teams, "channel string, team string")
    return revenue.count_records_by_team(
        read_table(spark, data_dir, "order_records"), lookup_df
    )


def orders_customers_full_join(
    spark: SparkSession, data_dir: str, how: str = "full"
) -> DataFrame:
    """Join order records to customers, using a full outer join by default."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return customers.join_orders_and_customers(inputs.records, inputs.customers, how)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count, gross revenue, refunds and net revenue of each known customer."""
    return customers.compute_customer_value(*SalesInputs.from_tables(spark, data_dir))


def weekly_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention by first-purchase cohort."""
    return customers.compute_weekly_retention(
        read_table(spark, data_dir, "order_records")
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct customer counts per channel."""
    return customers.unique_customers(read_table(spark, data_dir, "order_records"))


def top_skus_by_city(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank the top `k` products in each city by revenue."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return articles.top_products_by_city(inputs.records, inputs.customers, k)


def sku_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return articles.classify_products_abc(read_table(spark, data_dir, "order_records"))


def sku_refund_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's refunds across its products and compute net revenue per product."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return net_by_article(inputs.records, inputs.refunds)


def sku_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that are frequently bought together, with their lift."""
    return articles.find_frequent_pairs(
        read_table(spark, data_dir, "order_records"), min_baskets
    )


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products."""
    return articles.find_frequent_itemsets(read_table(spark, data_dir, "order_records"))


def sku_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into bundles by connected components of the co-purchase graph."""
    return articles.cluster_product_bundles(
        read_table(spark, data_dir, "order_records")
    )
