"""Audits for refunds missing from the report and refunds that exceed the order total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tallymill import schemas
from tallymill.audits.orders import get_furthest_stage_lines, with_outcome
from tallymill.functions.coercion import coerce_amount
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.orders import compute_full_order_totals
from tallymill.sales.refunds import compute_refund_totals


def find_unreported_refunds(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Sum refunds per unreported order, with reason `no_id`, `unknown_order` or `order_dropped`."""
    orders = get_furthest_stage_lines(records).withColumn("known", lit(True))
    refund_totals = compute_refund_totals(refunds).join(orders, "order_id", "left")
    reason = (
        when(isnull("order_id"), "no_id")
        .when(isnull("known"), "unknown_order")
        .when(col("outcome") != "reported", "order_dropped")
    )
    return (
        with_outcome(refund_totals, customers, profile=records)
        .select("order_id", reason.alias("reason"), "refund_count", "refunds_eur")
        .filter("reason IS NOT NULL")
        .transform(decimals_to_doubles)
    )


def find_over_refunded_orders(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return orders whose refunds exceed the total value of all their line items.

    `repeated_refunds` counts exact duplicate refund rows, which are the usual cause.
    """
    refund_totals = (
        refunds.groupBy(schemas.REFUND.names)
        .count()
        .groupBy("order_id")
        .agg(
            F.sum(coerce_amount("amount") * col("count")).alias("refunds_eur"),
            F.sum("count").alias("refund_count"),
            F.sum(col("count") - 1).alias("repeated_refunds"),
        )
        .filter("refunds_eur < 0")
    )
    return (
        compute_full_order_totals(records)
        .select("order_id", "gross_revenue_eur")
        .join(refund_totals, "order_id")
        .filter("gross_revenue_eur + refunds_eur < 0")
        .transform(decimals_to_doubles)
    )
