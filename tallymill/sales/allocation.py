"""Allocate each order's refunds across its SKUs to compute net revenue per SKU."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_multiply, when

from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.orders import get_full_order_lines
from tallymill.sales.refunds import with_refunds
from tallymill.sales.report import with_net_revenue

_MICROS_PER_UNIT = 1_000_000


def net_by_article(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate gross revenue, allocated refunds and net revenue by `sku`, including null.

    Refunds are allocated pro rata by the value of each SKU's positive lines. If an order has no
    positive line, the full refund goes to the SKU on its first line. Orders are deduplicated first,
    and every step before the final aggregation reuses the deduplication shuffle.
    """
    line_gross = col("line_gross")
    order_window = Window.partitionBy("order_id")
    order_skus = (
        get_full_order_lines(records)
        .groupBy("order_id", col("item_sku").alias("sku"))
        .agg(
            F.sum(line_gross).alias("gross"),
            F.sum(greatest(line_gross, lit(0))).alias("weight"),
            F.min("line_no").alias("line_no"),
        )
        .withColumn("total", F.sum("weight").over(order_window))
        .withColumn("is_first", col("line_no") == F.min("line_no").over(order_window))
    )
    allocated_refund = (
        when(col("total") > 0, _rounded_share("refunds_eur", "weight", "total"))
        .when(col("is_first"), col("refunds_eur"))
        .otherwise(0)
    )
    sku_totals = (
        with_refunds(order_skus, refunds)
        .groupBy("sku")
        .agg(
            F.sum("gross").alias("gross_revenue_eur"),
            F.sum(allocated_refund).alias("refunds_eur"),
        )
    )
    return decimals_to_doubles(with_net_revenue(sku_totals))


def _rounded_share(*column_names: str) -> Column:
    """Compute amount * weight / total to six decimal places, rounding half away from zero.

    `column_names` are the amount, weight and total columns, in that order. Spark would round the
    intermediate product and quotient, so this calculates in integer micros. It falls back to
    doubles only if the product overflows 38 digits.
    """
    amount, weight, total = (
        (col(name) * _MICROS_PER_UNIT).cast("decimal(38,0)") for name in column_names
    )
    product = try_multiply(F.abs(amount), weight)
    remainder = product % total
    exact = (product - remainder) / total + (remainder >= total - remainder).cast("int")
    approx = F.round(F.abs(amount) * (weight.cast("double") / total)).cast(
        "decimal(38,6)"
    )
    abs_share = coalesce(exact, approx) / _MICROS_PER_UNIT
    return when(amount < 0, -abs_share).otherwise(abs_share)
