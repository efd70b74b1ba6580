"""Revenue reports by time period and channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    grouping,
    isnotnull,
    isnull,
    last_day,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    substring,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from tallymill.functions.coercion import coerce_amount, parse_date
from tallymill.functions.columns import zero_if_null, sum_columns
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.operators.sets import union_by_name, union_with_source_label
from tallymill.sales.customers import get_active_customers
from tallymill.sales.lines import with_line_gross, get_valid_lines
from tallymill.sales.orders import compute_order_totals, compute_full_order_totals
from tallymill.sales.refunds import with_refunds
from tallymill.sales.report import (
    SUM_COLUMNS,
    compute_group_totals,
    select_order_measures,
    with_net_revenue,
)


def build_transaction_ledger(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Union all valid paid lines and all refunds into one ledger, without deduplication."""
    common_cols = ["order_id", parse_date("created_at").alias("entry_date")]
    sale_entries = with_line_gross(get_valid_lines(records)).select(
        *common_cols, col("line_gross").alias("amount_eur")
    )
    refund_entries = refunds.select(
        *common_cols, coerce_amount("amount").alias("amount_eur")
    )
    return decimals_to_doubles(
        union_with_source_label(
            {"sale": sale_entries, "refund": refund_entries}, "kind"
        )
    )


def net_revenue_by_order(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute net revenue from each full order's lines and refunds, regardless of customer status."""
    orders = with_refunds(compute_full_order_totals(records), refunds)
    output_cols = (
        "order_id",
        "customer_id",
        "channel",
        "order_date",
        "line_count",
        *SUM_COLUMNS,
    )
    return decimals_to_doubles(with_net_revenue(orders.select(*output_cols)))


def compute_daily_cash_flow(records: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sum revenue and refunds by `day`, with a running balance.

    Refunds are attributed to the refund date. Entries with an unparseable timestamp are grouped
    under a null day, which has a null balance.
    """
    entries = union_by_name(
        compute_full_order_totals(records).select(
            col("order_date").alias("day"), "gross_revenue_eur"
        ),
        refunds.select(
            parse_date("created_at").alias("day"),
            coerce_amount("amount").alias("refunds_eur"),
        ),
    )
    # The window processes one row per calendar day, regardless of order volume.
    balance_window = Window.partitionBy(isnull("day")).orderBy("day")
    return (
        entries.fillna(0)
        .groupBy("day")
        .agg(*sum_columns("gross_revenue_eur", "refunds_eur"))
        .withColumn("net_eur", col("gross_revenue_eur") + col("refunds_eur"))
        .withColumn(
            "balance_eur", when(isnotnull("day"), F.sum("net_eur").over(balance_window))
        )
        .transform(decimals_to_doubles)
    )


def compute_monthly_rollup(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Roll up the daily report's sales by month at city-channel, city, channel and total levels.

    Orders are rolled up over channels, and customer rows over cities, before the join. Each joined
    row then represents one customer in one group at one `level`, so distinct counts are exact at
    every level without a separate pass.
    """
    orders = select_order_measures(with_refunds(compute_order_totals(records), refunds))
    group_keys = ["customer_id", "month"]
    order_rollup = (
        orders.withColumn("month", substring("date", 1, 7))
        .groupingSets([[*group_keys, "channel"], group_keys], *group_keys, "channel")
        .agg(
            (grouping("channel") == 0).alias("by_channel"),
            lit(1).alias("unique_customers"),
            *sum_columns("orders_count", *SUM_COLUMNS),
        )
    )
    customer_rollup = (
        get_active_customers(customers)
        .groupingSets([["customer_id", "city"], ["customer_id"]], "customer_id", "city")
        .agg((grouping("city") == 0).alias("by_city"), count("*").alias("listings"))
    )
    level = (
        when(col("by_city") & col("by_channel"), "city_channel")
        .when(col("by_city"), "city")
        .when(col("by_channel"), "channel")
        .otherwise("total")
    )
    joined = order_rollup.join(customer_rollup, "customer_id").withColumn(
        "level", level
    )
    totals = compute_group_totals(joined, ["month", "level", "city", "channel"])
    return decimals_to_doubles(with_net_revenue(totals))


def compute_city_revenue_trend(daily_report: DataFrame) -> DataFrame:
    """Compute daily, month-to-date and trailing 7-day net revenue per city from the daily report.

    The output covers every day of each month in which the city had sales. Window partitions have
    one row per calendar day.
    """
    day = col("date").cast("date")
    city_months = (
        daily_report.groupBy("city", day.alias("day"))
        .agg(F.sum("net_revenue_eur").alias("net"))
        .groupBy("city", trunc("day", "month").alias("month"))
        .agg(map_from_entries(collect_list(struct("day", "net"))).alias("net_by_day"))
    )
    city_window = Window.partitionBy("city").orderBy(unix_date("day"))
    month_window = Window.partitionBy("city", "month").orderBy("day")
    net_revenue = zero_if_null(try_element_at("net_by_day", "day"))
    return (
        city_months.withColumn("day", explode(sequence("month", last_day("month"))))
        .select(
            "city",
            "day",
            net_revenue.alias("net_revenue_eur"),
            F.sum(net_revenue).over(month_window).alias("month_to_date_eur"),
            F.sum(net_revenue)
            .over(city_window.rangeBetween(-6, 0))
            .alias("last_7_days_eur"),
        )
        .transform(decimals_to_doubles)
    )


def estimate_order_value_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per channel using mergeable quantile sketches.

    Each estimate is an actual order value with a rank error of at most (order count / `accuracy`).
    """
    order_value = col("gross_revenue_eur").cast("double")
    return (
        compute_full_order_totals(records)
        .groupBy("channel")
        .agg(
            count("*").alias("orders_count"),
            percentile_approx(
                order_value, [p / 100 for p in percentiles], accuracy
            ).alias("values"),
        )
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "values")))
        .selectExpr(
            "channel", "key AS percent", "orders_count", "value AS gross_revenue_eur"
        )
    )


def count_records_by_team(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Count records per `team`, using a lookup table that maps `channel` to `team`.

    Teams with no records get a count of 0. Unmapped channels are grouped under a null team.
    """
    counts = records.groupBy("channel").count().join(teams, "channel", "full")
    return counts.groupBy("team").agg(
        F.sum(zero_if_null("count")).alias("record_count")
    )
