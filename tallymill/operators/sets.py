"""Union and intersect DataFrames, matching columns by name."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from tallymill.functions.columns import quoted


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union by name, keeping duplicates. Missing columns become null and numeric types widen."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(
    sources: Mapping[str, DataFrame], label_col: str = "source"
) -> DataFrame:
    """Union by name, adding a leading `label_col` column that identifies each row's source."""
    return union_by_name(
        *[df.select(lit(name).alias(label_col), "*") for name, df in sources.items()]
    )


def intersect_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames, using their common columns.

    Null equals null and NaN equals NaN. Uses a single aggregation instead of a join, so heavily
    duplicated rows are collapsed before the shuffle.
    """
    common_columns = [quoted(name) for name in left.columns if name in right.columns]
    combined_df = union_with_source_label(
        {"left": left.select(common_columns), "right": right.select(common_columns)},
        "_side",
    )
    is_left = col("_side") == "left"
    return (
        combined_df.groupBy(common_columns)
        .agg((bool_or(is_left) & bool_or(~is_left)).alias("_in_both"))
        .filter("_in_both")
        .select(common_columns)
    )
