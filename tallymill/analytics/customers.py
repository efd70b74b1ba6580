"""Customer reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    sequence,
    trunc,
    when,
    xxhash64,
)

from tallymill.functions.coercion import parse_date
from tallymill.functions.columns import sum_columns
from tallymill.operators.joins import skew_join
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.customers import get_customer_status
from tallymill.sales.lines import filter_paid_records
from tallymill.sales.orders import compute_full_order_totals
from tallymill.sales.refunds import with_refunds
from tallymill.sales.report import with_net_revenue


def join_orders_and_customers(
    records: DataFrame, customers: DataFrame, how: str = "full"
) -> DataFrame:
    """Join raw order records to raw customer rows with an `inner`, `left`, `right` or `full` join.

    The `side` column is `both`, `order_only` or `customer_only`.
    """
    side = (
        when(isnull("listed"), "order_only")
        .when(isnull("record_id"), "customer_only")
        .otherwise("both")
    )
    joined = skew_join(
        records.select("customer_id", "record_id", "order_id"),
        customers.select("customer_id", "city", "is_active", lit(True).alias("listed")),
        "customer_id",
        how,
    )
    return joined.withColumn("side", side).drop("listed")


def compute_customer_value(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Sum full-order totals and refunds per known customer, including customers with no orders."""
    customer_totals = (
        with_refunds(compute_full_order_totals(records), refunds)
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders_count"),
            *sum_columns("gross_revenue_eur", "refunds_eur"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    all_customers = (
        get_customer_status(customers)
        .join(customer_totals, "customer_id", "left")
        .fillna(0)
    )
    return decimals_to_doubles(with_net_revenue(all_customers)).select(
        "customer_id",
        (col("active_rows") > 0).alias("is_active"),
        "orders_count",
        "gross_revenue_eur",
        "refunds_eur",
        "net_revenue_eur",
        "first_date",
        "last_date",
    )


def compute_weekly_retention(records: DataFrame) -> DataFrame:
    """Compute customer retention by `cohort_week` (the week of first purchase) and `weeks_later`.

    Weeks start on Monday. In both windows, a partition has at most one row per calendar week.
    """
    active_weeks = (
        _get_customer_activity(records)
        .select("customer_id", trunc("day", "week").alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("customers") / col("cohort_size"))
    )


def unique_customers(records: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily and trailing 7-day distinct paying customers per channel.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. The input is scanned
    once and only sketches are shuffled. At `precision` 14 the typical error is under 1%.
    """
    daily_sketches = (
        _get_customer_activity(records)
        .groupBy("day", "channel")
        .agg(hll_sketch_agg(xxhash64("customer_id"), precision).alias("sketch"))
    )
    same_day_estimate = when(col("days_on") == 0, hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("days_on", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_on").alias("day"), "channel")
        .agg(
            F.max(same_day_estimate).alias("customers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers_7_days"),
        )
        .filter("customers IS NOT NULL")
    )


def _get_customer_activity(records: DataFrame) -> DataFrame:
    paid_records = filter_paid_records(records).withColumn(
        "day", parse_date("created_at")
    )
    return paid_records.select("customer_id", "channel", "day").dropna(
        subset=["customer_id", "day"]
    )
