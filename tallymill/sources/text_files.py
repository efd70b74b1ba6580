"""Read text files and validate that inputs exist."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.errors import MissingInputError
from tallymill.operators.reshape import has_rows
from tallymill.storage import count_matches

BYTE_ORDER_MARK = "\ufeff"


def require_input(spark: SparkSession, pattern: str) -> None:
    """Raise `MissingInputError` if a path or glob pattern has no matches."""
    if not count_matches(spark, pattern):
        raise MissingInputError(f"No input found at {pattern}")


def require_uploads(uploads: DataFrame, file_type: str) -> None:
    """Raise `MissingInputError` if the uploads DataFrame is empty."""
    if not has_rows(uploads):
        raise MissingInputError(f"There is no {file_type} file.")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file or folder, with one row per line in the `value` column."""
    require_input(spark, path)
    return spark.read.text(path)
