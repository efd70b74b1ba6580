"""Compare two tables that should match, for example after a migration or a job rewrite."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    first,
    greatest,
    inline_outer,
    lit,
    size,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.types import (
    CharType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    VarcharType,
)

from tallymill.errors import SettingsError
from tallymill.functions.columns import quoted
from tallymill.operators.sets import union_by_name
from tallymill.sources.records import from_records

DIFFERENCE_COLUMNS = (
    "column_name",
    "issue",
    "left_rows",
    "right_rows",
    "left_value",
    "right_value",
)

_SCHEMA_DIFF_SCHEMA = (
    "column_name string, left_position int, right_position int, "
    "left_type string, right_type string, issue string"
)


@dataclass(frozen=True)
class Tolerance:
    """Allowed numeric difference: at most `absolute`, or `relative` times the larger magnitude."""

    relative: float = 1e-6
    absolute: float = 1e-9


@dataclass(frozen=True)
class ComparisonResult:
    """The result of a comparison: both row counts and a count per issue type."""

    left_rows: int
    right_rows: int
    issues: dict[str, int]

    @property
    def passed(self) -> bool:
        return not self.issues

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the result as a single JSON record for a scheduler to consume."""
        schema = "passed boolean, left_rows bigint, right_rows bigint, issues map<string, bigint>"
        row = (self.passed, self.left_rows, self.right_rows, self.issues)
        from_records(spark, [row], schema).write.mode("overwrite").json(path)

    def __str__(self) -> str:
        summary = ", ".join(
            f"{issue}: {count}" for issue, count in sorted(self.issues.items())
        )
        status = "PASS" if self.passed else f"FAIL ({summary})"
        return f"{status}; {self.left_rows} rows on the left, {self.right_rows} on the right"


def compare_schemas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare column names, types and order, returning one row per column in either table.

    `issue` is the first match among `only_left`, `only_right`, `type`, `order` and `same`.
    Nullability is ignored, and char and varchar types are treated as `string`.
    """
    return from_records(
        left.sparkSession, _compare_columns(left, right), _SCHEMA_DIFF_SCHEMA
    )


def align_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Align two tables using null-safe key matching, returning one row per key.

    Key columns are nested in the `key` struct to avoid name collisions. `left_rows` and
    `right_rows` are the row counts per key, and the `left` and `right` structs each hold one
    of those rows. `differing` lists the mismatched common columns with both values.
    `issue` is `repeated_key`, `only_left`, `only_right`, `value`, or null if the rows match.

    Uses a single aggregation over the union of both tables, which collapses duplicate keys
    before the shuffle. A join would fan out on them.
    """
    key_aliases = {f"key_{index}": name for index, name in enumerate(keys)}
    key_columns = [
        col(quoted(name)).alias(alias) for alias, name in key_aliases.items()
    ]
    common_columns = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    values = struct(*[quoted(name) for name in common_columns])
    combined_df = union_by_name(
        left.select(*key_columns, values.alias("left")),
        right.select(*key_columns, values.alias("right")),
    )
    mismatches = [
        _describe_mismatch(
            name, left.schema[name].dataType, right.schema[name].dataType, tolerance
        )
        for name in common_columns
    ]
    typed_null = lit(None).cast(
        "struct<column_name:string,left_value:string,right_value:string>"
    )
    issue = (
        when(greatest("left_rows", "right_rows") > 1, "repeated_key")
        .when(col("right_rows") == 0, "only_left")
        .when(col("left_rows") == 0, "only_right")
        .when(size("differing") > 0, "value")
    )
    return (
        combined_df.groupBy(*key_aliases)
        .agg(
            F.count("left").alias("left_rows"),
            F.count("right").alias("right_rows"),
            first("left", ignorenulls=True).alias("left"),
            first("right", ignorenulls=True).alias("right"),
        )
        .withColumn("differing", array_compact(array(*mismatches, typed_null)))
        .withColumn("issue", issue)
        .withColumn(
            "key",
            struct(*[col(alias).alias(name) for alias, name in key_aliases.items()]),
        )
        .drop(*key_aliases)
    )


def compare_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Return one row per duplicate key, unmatched key or mismatched value.

    Strings must match exactly. Numbers of any type match within `tolerance`; null, NaN and
    infinities match only themselves. The output has the key columns followed by
    `DIFFERENCE_COLUMNS`, so a key that collides with one of those names raises `SettingsError`.
    """
    if collisions := [name for name in keys if name.lower() in DIFFERENCE_COLUMNS]:
        raise SettingsError(
            f"Rename the key {', '.join(collisions)}: the result has such a column."
        )
    value_mismatches = when(col("issue") == "value", col("differing"))
    return (
        align_by_key(left, right, keys, tolerance)
        .filter("issue IS NOT NULL")
        .select("*", inline_outer(value_mismatches))
        .select("key.*", *DIFFERENCE_COLUMNS)
    )


def summarize_comparison(
    left: DataFrame, right: DataFrame, differences: DataFrame
) -> ComparisonResult:
    """Build a pass/fail result from the schemas, row counts and row-level `differences`."""
    labels_df = union_by_name(
        left.select(lit("left_rows").alias("issue")),
        right.select(lit("right_rows").alias("issue")),
        differences.select("issue"),
    )
    issues = Counter(dict(labels_df.groupBy("issue").count().collect()))
    left_rows = issues.pop("left_rows", 0)
    right_rows = issues.pop("right_rows", 0)
    if left_rows != right_rows:
        issues["row_count"] = 1
    issues.update(f"column_{issue}" for *_, issue in _compare_columns(left, right))
    del issues["column_same"]
    return ComparisonResult(left_rows, right_rows, dict(issues))


def _compare_columns(left: DataFrame, right: DataFrame) -> list[tuple]:
    left_columns = _get_column_metadata(left)
    right_columns = _get_column_metadata(right)
    rows = []
    for name in left_columns | right_columns:
        left_position, left_type = left_columns.get(name, (None, None))
        right_position, right_type = right_columns.get(name, (None, None))
        if right_position is None:
            issue = "only_left"
        elif left_position is None:
            issue = "only_right"
        elif left_type != right_type:
            issue = "type"
        else:
            issue = "same" if left_position == right_position else "order"
        rows.append((name, left_position, right_position, left_type, right_type, issue))
    return rows


def _get_column_metadata(df: DataFrame) -> dict[str, tuple[int, str]]:
    return {
        field.name: (position, _type_name(field.dataType))
        for position, field in enumerate(df.schema, start=1)
    }


def _type_name(data_type: DataType) -> str:
    is_string = isinstance(data_type, StringType | CharType | VarcharType)
    return "string" if is_string else data_type.simpleString()


def _describe_mismatch(
    name: str, left_type: DataType, right_type: DataType, tolerance: Tolerance
) -> Column:
    """Return a struct of the column name and both values, or null if the values match."""
    left = col("left")[name]
    right = col("right")[name]
    left_str = left.cast("string")
    right_str = right.cast("string")
    types = (left_type, right_type)
    if all(isinstance(data_type, NumericType) for data_type in types):
        exact_types = not any(
            isinstance(data_type, FloatType | DoubleType) for data_type in types
        )
        is_match = _numbers_match(left, right, tolerance, exact_types)
    elif _type_name(left_type) == _type_name(right_type):
        is_match = left.eqNullSafe(right)
    else:
        is_match = left_str.eqNullSafe(right_str)
    return when(
        ~is_match,
        struct(
            lit(name).alias("column_name"),
            left_str.alias("left_value"),
            right_str.alias("right_value"),
        ),
    )


def _numbers_match(
    left: Column, right: Column, tolerance: Tolerance, exact_types: bool
) -> Column:
    left_double = left.cast("double")
    right_double = right.cast("double")
    diff = left_double - right_double
    if exact_types:
        # Distinct large integers can round to the same double.
        diff = coalesce(try_subtract(left, right).cast("double"), diff)
    max_magnitude = greatest(F.abs(left_double), F.abs(right_double))
    max_diff = greatest(lit(tolerance.absolute), max_magnitude * tolerance.relative)
    # Spark orders NaN above infinity, so one comparison excludes both.
    is_close = (max_magnitude < float("inf")) & (F.abs(diff) <= max_diff)
    return left.eqNullSafe(right) | coalesce(is_close, lit(False))
