"""Refund totals. Amounts are signed, normally negative, and identical rows are separate refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, count_if, isnull, lit

from tallymill.functions.coercion import coerce_amount, parse_number
from tallymill.functions.columns import zero_if_null
from tallymill.operators.grouping import collect_sorted_values

_TOTAL_TYPE = "decimal(38,6)"


def compute_refund_totals(refunds: DataFrame) -> DataFrame:
    """Count and sum refunds per `order_id`, including null. Supports streaming DataFrames."""
    return (
        refunds.select("order_id", parse_number("amount").alias("amount"))
        .groupBy("order_id")
        .agg(
            count("*").alias("refund_count"),
            count_if(isnull("amount")).alias("unreadable_count"),
            F.sum(zero_if_null("amount")).alias("refunds_eur"),
        )
    )


def with_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add each order's `refunds_eur`, defaulting to 0. Unmatched refunds are dropped.

    Both sides have one row per join key, so the join cannot be skewed.
    """
    totals = compute_refund_totals(refunds).select("order_id", "refunds_eur")
    return orders.join(totals, "order_id", "left").withColumn(
        "refunds_eur", zero_if_null("refunds_eur")
    )


def collect_refund_amounts(refunds: DataFrame) -> DataFrame:
    """Collect the `amounts` of each `order_id` in ascending order, with their sum."""
    amounts = refunds.select("order_id", coerce_amount("amount").alias("amount"))
    total = aggregate("amounts", lit(0).cast(_TOTAL_TYPE), lambda acc, x: acc + x)
    return collect_sorted_values(amounts, ["order_id"], "amount", "amounts").select(
        "order_id",
        col("amounts").cast("array<double>").alias("amounts"),
        total.cast("double").alias("refunds_eur"),
    )
