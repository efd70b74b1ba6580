"""The daily report under the legacy rules, used to validate migration to the new rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnull, lit, size, when

from tallymill.functions.coercion import coerce_amount, parse_date, parse_flag
from tallymill.operators.compare import Tolerance, align_by_key
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.orders import deduplicate_order_lines
from tallymill.sales.refunds import with_refunds
from tallymill.sales.report import REPORT_KEYS, build_report_from_orders

# A fractional quantity times a price has twelve decimal places, but sums keep only six.
# Calculating in micro-euros avoids the precision loss.
_MICROS_PER_EURO = 1_000_000


def build_legacy_report(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Build the daily report using the legacy rules, which differ in four ways.

    Records without items get one zero-valued line. Fractional quantities are not truncated. A null
    `is_active` flag counts as active. Sales with a null order ID, channel or city are dropped.
    """
    placeholder_items = array(lit(None))
    records = records.withColumn(
        "items", when(size("items") > 0, col("items")).otherwise(placeholder_items)
    )
    customers = customers.withColumn(
        "is_active", isnull("is_active") | parse_flag("is_active")
    )
    quantity = coerce_amount("item_qty")
    gross = (quantity * _MICROS_PER_EURO).cast("decimal(18,0)") * coerce_amount(
        "item_unit_price"
    )
    deduped = deduplicate_order_lines(records).filter(
        "order_id IS NOT NULL AND channel IS NOT NULL"
    )
    orders = with_refunds(deduped, refunds).withColumns(
        {
            "order_date": parse_date("created_at"),
            "items_sold": quantity,
            "gross_revenue_eur": gross,
            "refunds_eur": col("refunds_eur") * _MICROS_PER_EURO,
        }
    )
    report = decimals_to_doubles(
        build_report_from_orders(orders, customers.filter("city IS NOT NULL"))
    )
    amount_columns = [name for name in report.columns if name.endswith("_eur")]
    return report.withColumns(
        {name: col(name) / _MICROS_PER_EURO for name in amount_columns}
    )


def compare_reports(
    new_report: DataFrame, legacy_report: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return the mismatched groups of two reports, labeled `only_new`, `only_old` or `values`."""
    issue = (
        when(col("right_rows") == 0, "only_new")
        .when(col("left_rows") == 0, "only_old")
        .otherwise("values")
    )
    return (
        align_by_key(new_report, legacy_report, REPORT_KEYS, tolerance)
        .filter("issue IS NOT NULL")
        .select(
            "key.*",
            issue.alias("issue"),
            col("left.net_revenue_eur").alias("net_new_eur"),
            col("right.net_revenue_eur").alias("net_old_eur"),
        )
    )
