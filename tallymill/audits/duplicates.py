"""Audits for duplicate orders and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    size,
    when,
    xxhash64,
)

from tallymill import schemas
from tallymill.functions.coercion import parse_flag, parse_time
from tallymill.functions.columns import fingerprint, zero_if_null
from tallymill.operators.dedup import keep_first_with_count, keep_first
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import with_row_number, with_group_row_number
from tallymill.sales.lines import filter_paid_records
from tallymill.sales.orders import get_sort_columns, compute_order_totals
from tallymill.storage import materialize

COMPARED_FIELDS = ("customer_id", "channel", "created_at", "payment_status", "items")


def drop_exact_duplicates(records: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping every version of an order that differs in any field."""
    return records.select(schemas.ORDER.names).distinct()


def get_earliest_records(records: DataFrame) -> DataFrame:
    """Return each order's full earliest record, paid or not, with the record count as `copies`."""
    return keep_first_with_count(
        records, ["order_id"], get_sort_columns(records), "copies"
    )


def with_copy_number(records: DataFrame) -> DataFrame:
    """Number the records of each non-null order ID as `copy_no`, starting at 1 for the earliest."""
    headers = records.select("order_id", *get_sort_columns(records), "payment_status")
    return with_group_row_number(
        headers, "order_id", get_sort_columns(records), "copy_no"
    )


def find_order_conflicts(records: DataFrame) -> DataFrame:
    """Return orders with multiple records, listing any conflicting fields in `differing`.

    A field conflicts if its minimum and maximum hashes differ, which avoids pairwise comparisons.
    """
    versions = (
        records.filter("order_id IS NOT NULL")
        .withColumn("items", fingerprint("items"))
        .groupBy("order_id", *COMPARED_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
    )
    # Hashing treats null as a distinct value and keeps the aggregation buffer fixed-width.
    conflicting_fields = [
        when(F.min(xxhash64(name)) != F.max(xxhash64(name)), name)
        for name in COMPARED_FIELDS
    ]
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_file_date").alias("first_file_date"),
            F.max("last_file_date").alias("last_file_date"),
            array_compact(array(*conflicting_fields)).alias("differing"),
        )
        .filter("copies > 1")
    )


def find_duplicate_customers(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with multiple rows and the gross revenue overstated by the join fan-out."""
    duplicates = (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "city")
        .agg(
            count("*").alias("rows"), count_if(parse_flag("is_active")).alias("active")
        )
        .groupBy("customer_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("active").alias("active_rows"),
            count("*").alias("city_count"),
        )
        .filter("row_count > 1")
    )
    customer_totals = (
        compute_order_totals(records)
        .filter("order_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), F.sum("gross_revenue_eur").alias("gross"))
    )
    extra_rows = greatest(col("active_rows") - 1, lit(0))
    return duplicates.join(customer_totals, "customer_id", "left").select(
        *duplicates.columns,
        zero_if_null("orders").alias("orders_count"),
        (zero_if_null("gross") * extra_rows).cast("double").alias("overstated_eur"),
    )


def find_resubmitted_orders(
    records: DataFrame, max_gap_seconds: int = 600
) -> DataFrame:
    """Find orders that repeat the same customer and items under a new ID within `max_gap_seconds`.

    Each result includes the previous order and the first order in its resubmission chain.

    A client stuck in a retry loop can create an arbitrarily large group or chain, so per-group
    windows are avoided. Instead, orders are numbered in one global sort and self-joined to their
    predecessor by row number. A chain is then a run of consecutive numbers (gaps and islands).
    """
    earliest_records = keep_first(
        filter_paid_records(records)
        .filter("order_id IS NOT NULL")
        .withColumn(
            "basket", when(size("items") > 0, fingerprint("customer_id", "items"))
        ),
        ["order_id"],
        get_sort_columns(records),
    )
    epoch_seconds = (
        parse_time("created_at") - lit("1970-01-01").cast("timestamp_ntz")
    ).cast("long")
    orders = earliest_records.select(
        "basket", epoch_seconds.alias("second"), "order_id", "customer_id"
    ).dropna()
    numbered_orders = with_row_number(orders, ["basket", "second", "order_id"])
    previous_orders = numbered_orders.select(
        "basket",
        (col("place") + 1).alias("place"),
        col("second").alias("previous_second"),
        col("order_id").alias("previous_order_id"),
    )
    resubmissions = materialize(
        numbered_orders.join(previous_orders, ["place", "basket"])
        .withColumn("gap_seconds", col("second") - col("previous_second"))
        .filter(col("gap_seconds") <= max_gap_seconds)
        .select("place", "order_id", "customer_id", "previous_order_id", "gap_seconds")
    )
    chained_orders = with_row_number(resubmissions, ["place"], "repeat_no").withColumn(
        "chain", col("place") - col("repeat_no")
    )
    chain_starts = chained_orders.groupBy("chain").agg(
        min_by("previous_order_id", "place").alias("first_order_id")
    )
    return lookup_join(chained_orders, chain_starts, "chain").select(
        "order_id", "customer_id", "previous_order_id", "first_order_id", "gap_seconds"
    )
