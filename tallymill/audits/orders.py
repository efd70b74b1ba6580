"""Order audits: stage row counts, outcomes, revenue reconciliation, and missing or late data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from tallymill.functions.coercion import is_paid, parse_date
from tallymill.functions.columns import zero_if_null, sum_columns
from tallymill.operators.dedup import keep_first
from tallymill.operators.joins import lookup_join
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.operators.sets import union_by_name
from tallymill.sales.customers import get_customer_status
from tallymill.sales.lines import (
    explode_item_arrays,
    is_rejected,
    explode_items,
    split_item_arrays,
    leading_prices,
    with_line_gross,
)
from tallymill.sales.orders import (
    Keep,
    get_sort_columns,
    deduplicate_order_lines,
    compute_order_totals,
)
from tallymill.sources.records import from_records

STAGES = (
    "records",
    "paid_records",
    "lines",
    "rejected_lines",
    "valid_lines",
    "deduplicated",
    "active",
    "dated",
)

BUCKETS = (
    "not_paid",
    "rejected",
    "other_copy",
    "other_line",
    "no_active_customer",
    "bad_time",
    "reported",
    "repeated_customer",
)


def count_rows_by_stage(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the row count at each cleaning stage in `STAGES`, numbered by `step`."""
    is_record_start = col("line_no") <= 1
    is_line = col("line_no") > 0
    before_dedup = _explode_paid_lines(records, col("item_unit_price")).agg(
        count_if(is_record_start).alias("records"),
        count_if(is_record_start & col("paid")).alias("paid_records"),
        count_if(is_line).alias("lines"),
        count_if(is_rejected()).alias("rejected_lines"),
        count_if(is_line & ~is_rejected()).alias("valid_lines"),
    )
    after_dedup = (
        compute_order_totals(records)
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), count("order_date").alias("dated_orders"))
        .join(get_customer_status(customers), "customer_id", "left")
        .selectExpr(
            "sum(orders) AS deduplicated",
            "sum(orders * active_rows) AS active",
            "sum(dated_orders * active_rows) AS dated",
        )
    )
    stages = [
        struct(lit(step), lit(stage), zero_if_null(F.sum(stage)))
        for step, stage in enumerate(STAGES, start=1)
    ]
    counts = union_by_name(before_dedup, after_dedup).agg(
        array(*stages).alias("stages")
    )
    return counts.select(inline("stages").alias("step", "stage", "row_count"))


def get_furthest_stage_lines(records: DataFrame) -> DataFrame:
    """Return the line or record that reaches the furthest cleaning stage for each `order_id`.

    `stopped` is the drop reason (`not_paid`, `no_lines`, `all_rejected`), or null for a valid line.
    """
    drop_reasons = lit([None, "all_rejected", "no_lines", "not_paid"])
    reason_index = (
        when(~col("paid"), 3)
        .when(col("line_no") == 0, 2)
        .when(is_rejected(), 1)
        .otherwise(0)
    )
    lines = _explode_paid_lines(records, leading_prices()).withColumn(
        "shortfall", reason_index
    )
    return keep_first(
        lines, ["order_id"], ["shortfall", *get_sort_columns(records)]
    ).select(
        "order_id",
        "customer_id",
        *get_sort_columns(records),
        get(drop_reasons, "shortfall").alias("stopped"),
    )


def with_outcome(
    lines: DataFrame, customers: DataFrame, profile: DataFrame
) -> DataFrame:
    """Add `outcome` to rows from `get_furthest_stage_lines`: the first failed rule, or `reported`."""
    outcome = (
        when(isnotnull("stopped"), col("stopped"))
        .when(isnull("active_rows"), "unknown_customer")
        .when(col("active_rows") == 0, "inactive_customer")
        .when(parse_date("created_at").isNull(), "bad_time")
        .otherwise("reported")
    )
    customer_status = get_customer_status(customers)
    joined = lookup_join(lines, customer_status, "customer_id", "left", profile=profile)
    return joined.withColumn("outcome", outcome)


def classify_order_outcomes(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Label each order as `reported` or with the rule that excludes it from the report."""
    retained_record_id = when(isnull("stopped"), col("record_id"))
    orders = with_outcome(get_furthest_stage_lines(records), customers, profile=records)
    return orders.select("order_id", "outcome", retained_record_id.alias("record_id"))


def reconcile_revenue(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile the raw feed to the report, with a line count and value for each of the `BUCKETS`.

    The first seven buckets account for all lines. `reported` and `repeated_customer` sum to the
    report's gross revenue.

    Offsetting ledger entries avoid joining lines back to their orders: every valid line is first
    assigned to `other_copy`, then the lines retained by deduplication are reclassified.
    """
    initial_bucket = (
        when(~is_paid("payment_status"), "not_paid")
        .when(col("item_unit_price") < 0, "rejected")
        .otherwise("other_copy")
    )
    initial_entries = with_line_gross(explode_items(records)).select(
        initial_bucket, lit(1), "line_gross"
    )

    deduplicated_totals = (
        with_line_gross(deduplicate_order_lines(records, Keep.WHOLE_ORDER))
        .groupBy("order_id", "customer_id", "created_at")
        .agg(
            count("*").alias("lines"),
            F.sum("line_gross").alias("value"),
            min_by("line_gross", "line_no").alias("first_value"),
        )
        .groupBy("customer_id", parse_date("created_at").isNotNull().alias("dated"))
        .agg(count("*").alias("orders"), *sum_columns("lines", "value", "first_value"))
        .join(get_customer_status(customers), "customer_id", "left")
    )
    line_count, total_value, order_count, first_line_value = map(
        col, ("lines", "value", "orders", "first_value")
    )
    outcome = (
        when(zero_if_null("active_rows") == 0, "no_active_customer")
        .when(~col("dated"), "bad_time")
        .otherwise("reported")
    )
    extra_rows = when(outcome == "reported", col("active_rows") - 1).otherwise(0)
    adjustments = stack(
        lit(4),
        *(lit("other_copy"), -line_count, -total_value),
        *(lit("other_line"), line_count - order_count, total_value - first_line_value),
        *(outcome, order_count, first_line_value),
        *(
            lit("repeated_customer"),
            order_count * extra_rows,
            first_line_value * extra_rows,
        ),
    )

    zero_entries = from_records(
        records.sparkSession,
        [(bucket, 0, 0) for bucket in BUCKETS],
        "bucket string, line_count bigint, value_eur decimal(38,6)",
    )
    entries = zero_entries.union(initial_entries).union(
        deduplicated_totals.select(adjustments)
    )
    return decimals_to_doubles(
        entries.groupBy("bucket").agg(*sum_columns("line_count", "value_eur"))
    )


def flag_missing_days(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count records per `file_date` and flag dates in the inclusive range that have none."""
    date_range = from_records(
        records.sparkSession, [(start_date, end_date)], ["first", "last"]
    )
    date_spine = date_range.select(
        explode(sequence("first", "last")).alias("file_date")
    )
    return (
        union_by_name(
            date_spine, records.select("file_date", lit(True).alias("is_record"))
        )
        .groupBy("file_date")
        .agg(count("is_record").alias("record_count"))
        .withColumn("missing", col("record_count") == 0)
    )


def count_late_arrivals(records: DataFrame) -> DataFrame:
    """Count records and first-seen orders by `file_date` and `days_late`."""
    records_with_id = records.filter("order_id IS NOT NULL")
    first_arrivals = keep_first(
        records_with_id, ["order_id"], ["file_date", "record_id"]
    )
    days_late = datediff("file_date", parse_date("created_at")).alias("days_late")
    return (
        union_by_name(
            records.select("file_date", days_late, lit(True).alias("is_record")),
            first_arrivals.select("file_date", days_late, lit(True).alias("is_first")),
        )
        .groupBy("file_date", "days_late")
        .agg(
            count("is_record").alias("record_count"),
            count("is_first").alias("first_arrivals"),
        )
    )


def _explode_paid_lines(records: DataFrame, prices: Column) -> DataFrame:
    """Explode each paid record into one row per element of `prices`.

    Unpaid or empty records produce a single placeholder row with `line_no` 0.
    """
    item_arrays = split_item_arrays(records).withColumn(
        "paid", is_paid("payment_status")
    )
    masked_arrays = item_arrays.withColumn("item_unit_price", when(col("paid"), prices))
    return explode_item_arrays(masked_arrays, keep_empty=True)
