"""Skew-resistant grouped aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    floor,
    isnotnull,
    log2,
    shiftright,
    sort_array,
    struct,
    transform,
)

# Values in the same bucket are within 0.3% of each other.
_BUCKETS_PER_DOUBLING = 256


def collect_sorted_values(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values, including duplicates, into the ascending array `output_col`.

    Duplicates are shuffled as counts and expanded only in the output row. That row still holds
    the entire array, so use this only when the full list is needed.
    """
    runs = df.groupBy(*keys, value_col).agg(count("*").cast("int").alias("_repeats"))
    sorted_runs = sort_array(collect_list(struct(value_col, "_repeats")))
    values = transform(
        sorted_runs, lambda run: array_repeat(run[value_col], run["_repeats"])
    )
    return runs.groupBy(*keys).agg(flatten(values).alias(output_col))


def positive_median(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median of the positive values for each non-null key.

    Spark's built-in `median` holds all of a key's values in memory. This builds a histogram with
    narrow logarithmic buckets, finds the bucket containing the median, and sorts only the
    distinct values in that bucket.
    """
    value_counts = (
        df.filter(isnotnull(key) & (col(value_col) > 0))
        .groupBy(key, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(log2(value_col) * _BUCKETS_PER_DOUBLING))
    )
    key_window = Window.partitionBy(key)
    median_rank = shiftright(F.sum("_rows").over(key_window) + 1, 1)
    preceding_rows = F.sum("_rows").over(key_window.orderBy("_band")) - col("_rows")
    median_buckets = (
        value_counts.groupBy(key, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_place_in_band", median_rank - preceding_rows)
        .filter(col("_place_in_band").between(1, col("_rows")))
        .drop("_rows")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(key, "_band").orderBy(value_col)
    )
    return (
        value_counts.join(median_buckets, [key, "_band"])
        .withColumn("_reached", cumulative_count)
        .filter("_reached >= _place_in_band")
        .groupBy(key)
        .agg(F.min(value_col).alias(output_col))
    )
