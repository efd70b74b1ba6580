"""The daily report: orders, customers, items and revenue by date, city and channel.

Orders are pre-aggregated by customer, date and channel before the customer join. This reduces
the walk-in account to a few rows regardless of its order volume, which prevents join skew. It
also leaves one row per customer in each group, so both distinct counts become plain sums.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tallymill.functions.columns import sum_columns
from tallymill.sales.customers import get_customer_cities
from tallymill.sales.orders import Keep, compute_order_totals
from tallymill.sales.refunds import with_refunds

REPORT_KEYS = ("date", "city", "channel")
COUNT_COLUMNS = ("orders_count", "unique_customers")
SUM_COLUMNS = ("items_sold", "gross_revenue_eur", "refunds_eur")
REPORT_COLUMNS = (*REPORT_KEYS, *COUNT_COLUMNS, *SUM_COLUMNS, "net_revenue_eur")


def build_daily_report(
    records: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    keep: Keep = Keep.FIRST_LINE,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Build the report from the raw inputs, with monetary amounts as exact decimals.

    Refunds are attributed to the order date and included only if the order is in the report.
    """
    orders = compute_order_totals(records, keep, time_formats)
    return build_report_from_orders(with_refunds(orders, refunds), customers)


def build_report_from_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the report from order-level rows that already include `refunds_eur`."""
    customer_totals = _aggregate_per_customer(orders).join(
        get_customer_cities(customers), "customer_id"
    )
    return with_net_revenue(compute_group_totals(customer_totals, REPORT_KEYS))


def build_report_from_city_orders(orders: DataFrame) -> DataFrame:
    """Build the report from orders that already include `refunds_eur`, `city` and `listings`."""
    return with_net_revenue(
        compute_group_totals(
            _aggregate_per_customer(orders, "city", "listings"), REPORT_KEYS
        )
    )


def select_order_measures(orders: DataFrame) -> DataFrame:
    """Filter to reportable orders and add the ISO `date` and `orders_count`.

    The order with a null id contributes to the sums but not to the order count.
    """
    return orders.filter(
        "order_date IS NOT NULL AND customer_id IS NOT NULL"
    ).withColumns(
        {
            "date": col("order_date").cast("string"),
            "orders_count": isnotnull("order_id").cast("long"),
        }
    )


def compute_group_totals(customer_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by `keys`, given one row per customer and group.

    Sums are weighted by the customer's `listings` in the group; counts are not.
    """
    weighted_sums = [
        F.sum(col(name) * col("listings")).alias(name) for name in SUM_COLUMNS
    ]
    return customer_totals.groupBy(*keys).agg(
        *sum_columns(*COUNT_COLUMNS), *weighted_sums
    )


def with_net_revenue(totals: DataFrame) -> DataFrame:
    """Add `net_revenue_eur`. Refunds are negative, so they are added to gross revenue."""
    return totals.withColumn(
        "net_revenue_eur", col("gross_revenue_eur") + col("refunds_eur")
    )


def _aggregate_per_customer(orders: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = select_order_measures(orders).groupBy(
        "customer_id", "date", "channel", *extra_keys
    )
    return grouped.agg(
        *sum_columns("orders_count", *SUM_COLUMNS), lit(1).alias("unique_customers")
    )
