"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a `Column`, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero, keeping the numeric type."""
    return coalesce(value, lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def is_first_in_partition() -> Column:
    """Check whether a row is the first in its partition, and therefore in its output file."""
    return monotonically_increasing_id() % 2**33 == 0


def fingerprint(*columns: ColumnOrName) -> Column:
    """Hash columns to 32 bytes, so wide or nested rows can be compared without shuffling them.

    Null, an empty string, an empty array, a null element and a struct element with all-null
    fields each hash differently.
    """
    row_json = to_json(struct(*columns), {"ignoreNullFields": "false"})
    return unhex(sha2(row_json, 256))
