"""Apply user-defined Python rules to a DataFrame as UDFs.

Use these for logic that cannot be written as a column expression. Values are sent to Python in
Arrow batches, nulls are passed as `None`, and an exception in a rule fails the job. If a rule is
defined at module level, that module must be importable on the executors.
"""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, udf


def apply_rule(
    df: DataFrame,
    column: str,
    rule: Callable[[Any], Any],
    result_type: str,
    *,
    into: str | None = None,
) -> DataFrame:
    """Replace `column` with `rule(value)`, or write the result to the column named by `into`.

    The new column can then be filtered, grouped or sorted on like any other.
    """
    return df.withColumn(into or column, udf(rule, result_type, useArrow=True)(column))


def run_rule_chain(
    df: DataFrame,
    column: str,
    *,
    expand: Callable[[Any], Iterable[Any]],
    transform: Callable[[Any], Any],
    keep: Callable[[Any], bool],
    key: Callable[[Any], Any],
    value_type: str,
    key_type: str,
) -> DataFrame:
    """Expand each value into elements, then transform, filter and key them.

    Returns one (`key`, `value`) row per element that passes `keep`. All four rules run in one UDF
    call per input row, so data is sent to Python once and dropped elements are never sent back.
    """

    def apply_chain(raw_value):
        return [
            (key(value), value)
            for value in map(transform, expand(raw_value))
            if keep(value)
        ]

    chain_udf = udf(
        apply_chain, f"array<struct<key:{key_type},value:{value_type}>>", useArrow=True
    )
    return df.select(inline(chain_udf(column)))
