"""Deduplicate by key using an explicit sort order.

`dropDuplicates` keeps an arbitrary row, so callers cannot choose which duplicate is retained.
Both operators here take a sort order and reduce each input partition before the shuffle, so even
a key with a billion duplicates shuffles only one candidate per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, min_by, row_number, struct

from tallymill.functions.columns import ColumnOrName, as_column


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    ties: bool = False,
) -> DataFrame:
    """Keep the first row per key by `order_by`, ascending, nulls last. Null keys form one group.

    With `ties`, all rows tied for first are kept. Spark optimizes the rank filter into a window
    group limit before and after the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[as_column(c).asc_nulls_last() for c in order_by]
    )
    rank = F.rank() if ties else row_number()
    return df.withColumn("_rank", rank.over(window)).filter("_rank = 1").drop("_rank")


def build_sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    """Build a struct sort key with the same ordering as `keep_first`: ascending, nulls last."""
    parts = [
        part for column in order_by for part in (isnull(column), as_column(column))
    ]
    return struct(*[part.alias(f"part_{index}") for index, part in enumerate(parts)])


def keep_first_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count_col: str
) -> DataFrame:
    """Keep the first row per key by `order_by` and add the key's row count as `count_col`.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            min_by(struct(*value_columns), build_sort_key(order_by)).alias("_first"),
            count("*").alias(count_col),
        )
        .select(*keys, "_first.*", count_col)
        .select(*df.columns, count_col)
    )
