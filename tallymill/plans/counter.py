"""Counter sales reports and reconciliation against a copy in another system."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import counter
from tallymill.operators.compare import (
    Tolerance,
    summarize_comparison,
    compare_rows,
    compare_schemas,
)
from tallymill.operators.sets import union_with_source_label, intersect_by_name
from tallymill.sinks.tables import save_parquet
from tallymill.sources.tables import read_table
from tallymill.storage import new_work_folder

ORIGINAL_TABLE = "counter_sales"
COPY_TABLE = "counter_sales_copy"

log = logging.getLogger(__name__)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total counter revenue by city, largest first."""
    return counter.revenue_by_city(read_table(spark, data_dir, ORIGINAL_TABLE))


def large_counter_sales(
    spark: SparkSession, data_dir: str, above: int = 6
) -> DataFrame:
    """List the counter sales above a quantity threshold, with their revenue."""
    return counter.filter_large_sales(
        read_table(spark, data_dir, ORIGINAL_TABLE), above
    )


def counter_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the counter sales into one row of control totals."""
    return counter.compute_control_totals(read_table(spark, data_dir, ORIGINAL_TABLE))


def counter_sales_sorted(
    spark: SparkSession, data_dir: str, key: str = "revenue", descending: bool = True
) -> DataFrame:
    """Sort all counter sales by `key` (revenue by default) and assign row numbers."""
    return counter.sort_sales(
        read_table(spark, data_dir, ORIGINAL_TABLE), key, descending=descending
    )


def counter_sales_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the counter sales table and its copy, matching columns by name."""
    return union_with_source_label(
        {
            name: read_table(spark, data_dir, name)
            for name in (ORIGINAL_TABLE, COPY_TABLE)
        }
    )


def counter_sales_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows present in both the counter sales table and its copy."""
    return intersect_by_name(
        read_table(spark, data_dir, ORIGINAL_TABLE),
        read_table(spark, data_dir, COPY_TABLE),
    )


def schema_diff(
    spark: SparkSession,
    data_dir: str,
    left: str = ORIGINAL_TABLE,
    right: str = COPY_TABLE,
) -> DataFrame:
    """Compare the column names, order and types of two tables."""
    return compare_schemas(
        read_table(spark, data_dir, left), read_table(spark, data_dir, right)
    )


def table_diff(
    spark: SparkSession,
    data_dir: str,
    left: str = ORIGINAL_TABLE,
    right: str = COPY_TABLE,
    keys: Sequence[str] = ("id",),
    tolerance: Tolerance = Tolerance(),
    output_dir: str | None = None,
) -> DataFrame:
    """Compare two tables by key, and write all differences and a summary with both row counts."""
    base_dir = output_dir or new_work_folder(spark, "diff")
    tables = read_table(spark, data_dir, left), read_table(spark, data_dir, right)
    diff_df = save_parquet(
        compare_rows(*tables, keys, tolerance), f"{base_dir}/differences"
    )
    summary = summarize_comparison(*tables, diff_df)
    summary.save(spark, f"{base_dir}/verdict")
    log.info("%s against %s: %s", left, right, summary)
    return diff_df
