"""Data quality audits for orders, customers and refunds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.audits import duplicates, orders, refunds, values
from tallymill.functions.coercion import PAID_SYNONYMS
from tallymill.sales.inputs import SalesInputs
from tallymill.sources.tables import read_table


def sales_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output rows of each cleaning stage."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return orders.count_rows_by_stage(inputs.records, inputs.customers)


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order as reported, or with the rule that excludes it."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return orders.classify_order_outcomes(inputs.records, inputs.customers)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order line amounts with reported gross revenue."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return orders.reconcile_revenue(inputs.records, inputs.customers)


def missing_order_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Flag the days in a date range that have no order file."""
    return orders.flag_missing_days(
        read_table(spark, data_dir, "order_records"), first_day, last_day
    )


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by arrival delay to show when a day's data can be finalized."""
    return orders.count_late_arrivals(read_table(spark, data_dir, "order_records"))


def distinct_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate order records, keeping every distinct version."""
    return duplicates.drop_exact_duplicates(
        read_table(spark, data_dir, "order_records")
    )


def orders_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record of each order, with all its columns and the order's record count."""
    return duplicates.get_earliest_records(read_table(spark, data_dir, "order_records"))


def order_copy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each order's records chronologically to trace status changes."""
    return duplicates.with_copy_number(read_table(spark, data_dir, "order_records"))


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate orders and their conflicting fields."""
    return duplicates.find_order_conflicts(read_table(spark, data_dir, "order_records"))


def duplicate_customer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customers and the amount by which they inflate gross revenue."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return duplicates.find_duplicate_customers(inputs.records, inputs.customers)


def resubmitted_orders(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 600
) -> DataFrame:
    """Find orders resubmitted under a new ID within `max_gap_seconds`."""
    return duplicates.find_resubmitted_orders(
        read_table(spark, data_dir, "order_records"), max_gap_seconds
    )


def unreported_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the refunds excluded from the report, with the reason."""
    return refunds.find_unreported_refunds(*SalesInputs.from_tables(spark, data_dir))


def over_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose refunds exceed their value."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    return refunds.find_over_refunded_orders(inputs.records, inputs.refunds)


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, distinct and unparseable values in each raw column."""
    return values.profile_data_quality(*SalesInputs.from_tables(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """List order lines whose price is unparseable or an outlier against the product's median."""
    return values.find_price_anomalies(
        read_table(spark, data_dir, "order_records"), factor
    )


def payment_status_normalize(
    spark: SparkSession, data_dir: str, synonyms: Sequence[str] = PAID_SYNONYMS
) -> DataFrame:
    """Normalize synonyms of the `paid` status and flag the recovered records."""
    return values.normalize_payment_status(
        read_table(spark, data_dir, "order_records"), synonyms
    )


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants by normalized city name."""
    return values.find_city_spelling_variants(
        read_table(spark, data_dir, "customer_records")
    )
