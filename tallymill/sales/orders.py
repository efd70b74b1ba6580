"""Aggregate line items into orders, and join orders to customers to produce sales.

An order may have duplicate records. Deduplication keeps the earliest paid one with a valid line.
An order produces one sale for each active row of its customer in the customer table.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallymill.functions.coercion import parse_date
from tallymill.functions.columns import sum_columns
from tallymill.operators.dedup import keep_first
from tallymill.operators.joins import skew_join
from tallymill.sales.customers import get_active_customers, get_customer_cities
from tallymill.sales.lines import (
    explode_item_arrays,
    has_valid_line,
    is_rejected,
    split_item_arrays,
    leading_prices,
    filter_paid_records,
    with_line_gross,
)

# Sort key for loaded records, earliest first. Timestamps are compared as strings.
RECORD_SORT_COLUMNS = ("created_at", "file_date", "record_id")
# Equivalent sort key for records read directly from files.
FILE_RECORD_SORT_COLUMNS = ("created_at", "file_name", "record_no")

CLEAN_COLUMNS = (
    "order_id",
    "customer_id",
    "city",
    "channel",
    "order_date",
    "items_sold",
    "gross_revenue_eur",
)


class Keep(StrEnum):
    """Which lines of an order's earliest record to keep.

    `FIRST_LINE` is the daily report's established rule: it deduplicates at line level, so an
    order's remaining lines are dropped along with its duplicate records. `WHOLE_ORDER` keeps
    those lines.
    """

    FIRST_LINE = "first_line"
    WHOLE_ORDER = "whole_order"


def get_sort_columns(records: DataFrame) -> tuple[str, ...]:
    """Return the sort columns for the given records or their lines."""
    return (
        RECORD_SORT_COLUMNS
        if "record_id" in records.columns
        else FILE_RECORD_SORT_COLUMNS
    )


def deduplicate_order_lines(
    records: DataFrame, keep: Keep = Keep.FIRST_LINE
) -> DataFrame:
    """Return valid lines deduplicated by `order_id`; null ids are treated as one order."""
    paid_records = split_item_arrays(filter_paid_records(records))
    if keep == Keep.FIRST_LINE:
        leading_lines = explode_item_arrays(
            paid_records.withColumn("item_unit_price", leading_prices())
        )
        sort_columns = [*get_sort_columns(records), "line_no"]
        return keep_first(
            leading_lines.filter(~is_rejected()), ["order_id"], sort_columns
        )
    # Deduplicate at record level first, so only the retained records are exploded.
    deduplicated = keep_first(
        paid_records.filter(has_valid_line()), ["order_id"], get_sort_columns(records)
    )
    return explode_item_arrays(deduplicated).filter(~is_rejected())


def compute_order_totals(
    records: DataFrame, keep: Keep = Keep.FIRST_LINE, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return one row per order with its header fields, date and totals of its retained lines.

    `order_date` is null if the timestamp cannot be parsed. The aggregation reuses the shuffle
    by `order_id`.
    """
    header_columns = ["order_id", "customer_id", "channel", *get_sort_columns(records)]
    measures = {
        "line_count": lit(1).cast("long"),
        "items_sold": col("item_qty"),
        "gross_revenue_eur": col("line_gross"),
    }
    lines = with_line_gross(deduplicate_order_lines(records, keep)).withColumns(
        measures
    )
    if keep == Keep.FIRST_LINE:
        orders = lines.select(*header_columns, *measures)
    else:
        orders = lines.groupBy(header_columns).agg(*sum_columns(*measures))
    return orders.withColumn("order_date", parse_date("created_at", time_formats))


def compute_full_order_totals(records: DataFrame) -> DataFrame:
    """Aggregate all valid lines of each order with a non-null id. Most analyses build on this."""
    return compute_order_totals(
        records.filter("order_id IS NOT NULL"), Keep.WHOLE_ORDER
    )


def get_full_order_lines(records: DataFrame) -> DataFrame:
    """Return the lines that `compute_full_order_totals` aggregates, with their gross amounts."""
    return with_line_gross(
        deduplicate_order_lines(
            records.filter("order_id IS NOT NULL"), Keep.WHOLE_ORDER
        )
    )


def join_active_customers(
    orders: DataFrame, customers: DataFrame, *, profile: DataFrame | None = None
) -> DataFrame:
    """Join each order to every active row of its customer, adding that row's `city`.

    Hot keys, such as the shared walk-in account, are spread across tasks. Pass the raw
    records as `profile` to detect them without computing the orders twice.
    """
    return skew_join(
        orders, get_active_customers(customers), "customer_id", profile=profile
    )


def join_customer_cities(
    orders: DataFrame, customers: DataFrame, *, profile: DataFrame
) -> DataFrame:
    """Like `join_active_customers`, but return one row per order and city, with a `listings` count.

    Both the cleaned orders and the report can be built from this one join.
    """
    return skew_join(
        orders, get_customer_cities(customers), "customer_id", profile=profile
    )


def build_clean_orders(matched_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the `orders_clean` table from matched orders with a parseable timestamp."""
    return (
        matched_orders.filter("order_date IS NOT NULL")
        .withColumns(
            {
                "order_date": col("order_date").cast("string"),
                "gross_revenue_eur": col("gross_revenue_eur").cast("double"),
            }
        )
        .select(*CLEAN_COLUMNS, *extra_columns)
    )


def get_undated_orders(matched_orders: DataFrame) -> DataFrame:
    """Return the distinct matched orders excluded because their timestamp cannot be parsed."""
    columns = ("order_id", "customer_id", "channel", "created_at", "items_sold")
    return (
        matched_orders.filter("order_date IS NULL")
        .select(*columns, "gross_revenue_eur")
        .distinct()
    )
