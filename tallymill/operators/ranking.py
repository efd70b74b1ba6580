"""Top-k per group, row numbering and global running totals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallymill.functions.columns import ColumnOrName, as_column, zero_if_null
from tallymill.operators.joins import lookup_join
from tallymill.storage import checkpoint


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Keep the first `k` rows of each group, with a 1-based row number in `place`.

    For `k` below 1,000, Spark applies the group limit both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number ordered by `order_by`, which must have no ties.

    An unpartitioned window would move all rows to a single task. Instead, the data is range
    partitioned and numbered within each partition, and only per-partition counts are collected
    to compute the offsets. Rows are returned in sorted order.
    """
    partitioned_df = _range_partition_and_sort(df, order_by)
    numbered_df = _with_partition_offsets(partitioned_df, lit(0)).withColumn(
        output_col, _place()
    )
    return numbered_df.select(*df.columns, output_col)


def with_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each non-null `key`, ordered by `order_by`, nulls last.

    A window would process each group in a single task. Instead, rows are numbered globally so a
    large group can span partitions, and each group's starting offset is then subtracted.
    """
    sort_columns = [as_column(column).asc_nulls_last() for column in order_by]
    numbered_df = with_row_number(
        df.filter(isnotnull(key)), [key, *sort_columns], output_col
    )
    group_starts = numbered_df.groupBy(key).agg(F.min(output_col).alias("_start"))
    row_number = (col(output_col) - col("_start") + 1).alias(output_col)
    return lookup_join(numbered_df, group_starts, key).select(*df.columns, row_number)


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add the row number `place` and the `running_total` and `grand_total` of `value_col`.

    Like `with_row_number`, this range partitions by `order_by` and adds each partition's offset.
    """
    partition_running_total = F.sum(zero_if_null(value_col)).over(
        Window.partitionBy("_range").orderBy("_serial")
    )
    return _with_partition_offsets(
        _range_partition_and_sort(df, order_by), zero_if_null(value_col)
    ).select(
        *df.columns,
        _place().alias("place"),
        (col("_total_before") + partition_running_total).alias("running_total"),
        col("_grand_total").alias("grand_total"),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Spark resamples range boundaries on every evaluation, so checkpoint to keep them stable.
    return checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def _with_partition_offsets(partitioned_df: DataFrame, value: Column) -> DataFrame:
    """Add the row count and the sum of `value` over all preceding partitions to each row.

    There is at most one range per shuffle partition, so the offsets are small enough to collect
    to the driver and embed in the plan as a literal.
    """
    stats_df = partitioned_df.groupBy("_range").agg(
        F.min("_serial"), count("*"), F.sum(value)
    )
    stats_by_partition = {
        partition_id: stats for partition_id, *stats in stats_df.collect()
    }
    offsets, row_count, total = [], 0, 0
    for partition_id in range(max(stats_by_partition, default=-1) + 1):
        first_id, partition_rows, partition_total = stats_by_partition.get(
            partition_id, (0, 0, 0)
        )
        offsets.append([first_id, row_count, str(total)])
        row_count = row_count + partition_rows
        total = total + partition_total
    total_type = stats_df.dtypes[-1][1]

    def lookup_offset(index: int, type_name: str) -> Column:
        offsets_json = lit(json.dumps([offset[index] for offset in offsets]))
        return from_json(offsets_json, "array<string>").cast(f"array<{type_name}>")[
            col("_range")
        ]

    return partitioned_df.withColumns(
        {
            "_first_serial": lookup_offset(0, "bigint"),
            "_rows_before": lookup_offset(1, "bigint"),
            "_total_before": lookup_offset(2, total_type),
            "_grand_total": lit(str(total)).cast(total_type),
        }
    )


def _place() -> Column:
    return col("_rows_before") + col("_serial") - col("_first_serial") + 1
