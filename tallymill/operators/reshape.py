"""Reshape DataFrames, cast column types and validate required columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    get,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    when,
)
from pyspark.sql.types import DecimalType

from tallymill.errors import MissingFieldError
from tallymill.functions.columns import quoted

_REPEAT_BLOCK_SIZE = 65_536


def split_struct_array(frame: DataFrame, column: str, prefix: str) -> DataFrame:
    """Replace an array of structs with one array per struct field, named `prefix` + field name.

    Spark reads every field when exploding an array of structs. Separate arrays let it prune the
    fields that the query does not use.
    """
    fields = frame.schema[column].dataType.elementType.fieldNames()
    field_arrays = [col(column)[field].alias(prefix + field) for field in fields]
    return frame.select("*", *field_arrays).drop(column)


def explode_parallel_arrays(
    frame: DataFrame,
    columns: Sequence[str],
    *,
    lead: str,
    position: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode the array `lead` and take the element at the same index from each of `columns`.

    The `position` column holds the 1-based index. A null or empty `lead` produces no rows, or
    with `keep_empty`, one row of nulls at position 0.
    """
    explode = posexplode_outer if keep_empty else posexplode
    elements = {name: get(quoted(name), "_index") for name in columns if name != lead}
    ordinal = coalesce(col("_index") + 1, lit(0))
    return (
        frame.select("*", explode(quoted(lead)).alias("_index", "_element"))
        .withColumns({**elements, lead: col("_element"), position: ordinal})
        .drop("_index", "_element")
    )


def repeat_rows(frame: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Null or counts below 1 emit no rows.

    Rows are generated in blocks so that large counts do not exceed the array size limit.
    """
    count = col(quoted(count_col))
    blocks = when(count > 0, sequence(count, lit(1), lit(-_REPEAT_BLOCK_SIZE)))
    block = array_repeat(lit(0), least("_left", lit(_REPEAT_BLOCK_SIZE)).cast("int"))
    return (
        frame.withColumn("_left", F.explode(blocks))
        .withColumn("_left", F.explode(block))
        .drop("_left", count_col)
    )


def cast_columns(frame: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types."""
    return frame.withColumns(
        {name: col(quoted(name)).cast(dtype) for name, dtype in types.items()}
    )


def decimals_to_doubles(frame: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as the last step before displaying or writing a result."""
    names = [
        field.name for field in frame.schema if isinstance(field.dataType, DecimalType)
    ]
    return cast_columns(frame, dict.fromkeys(names, "double"))


def has_rows(frame: DataFrame) -> bool:
    """Return whether any row exists, without opening every partition as `isEmpty` does."""
    return bool(frame.select(lit(True)).take(1))


def require_columns(frame: DataFrame, columns: Sequence[str]) -> None:
    """Raise `MissingFieldError` if a column is missing from the schema or is entirely null.

    An explicit schema fills missing fields with nulls, so checking names is not enough. The check
    stops at the first complete row, so it is cheap on valid input. An empty DataFrame passes.
    """
    missing = [name for name in columns if name not in frame.columns]
    if not missing:
        is_complete = reduce(and_, (col(quoted(name)).isNotNull() for name in columns))
        if has_rows(frame.filter(is_complete)):
            return
        row_count, *non_null_counts = frame.agg(
            F.count("*"), *[F.count(quoted(n)) for n in columns]
        ).first()
        missing = [
            name
            for name, count in zip(columns, non_null_counts)
            if row_count and not count
        ]
    if missing:
        raise MissingFieldError(
            f"Required field absent throughout: {', '.join(missing)}"
        )
