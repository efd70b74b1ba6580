"""Read CSV files with a header row.

Upstream senders reorder, add and drop columns, so columns are always resolved by name. Use
`read_csv` for an export whose files share one header, and `parse_csv_uploads` for many small
uploads that each have their own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallymill.errors import MissingFieldError
from tallymill.functions.columns import quoted
from tallymill.sources.text_files import require_input

# Quotes inside a quoted field are escaped by doubling. Files with mismatched headers are rejected.
_READ_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}

# Matches a comma and the following field. An unterminated quote runs to the end of the line.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?+[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read the columns in `schema` by name from a CSV file or folder.

    Empty fields become null and whitespace is not trimmed. `multiline` allows line breaks inside
    quoted fields, but prevents a file from being split across tasks.
    """
    require_input(spark, path)
    raw_df = spark.read.csv(path, multiLine=multiline, **_READ_OPTIONS)
    if missing := [name for name in schema.fieldNames() if name not in raw_df.columns]:
        raise MissingFieldError(f"{path} has no column {', '.join(missing)}")
    return raw_df.select(
        [col(quoted(f.name)).cast(f.dataType).alias(f.name) for f in schema]
    )


def read_csv_inferred(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or folder, taking names from the header and inferring types from all rows.

    Integer columns are widened to `bigint` so the schema stays stable as values grow.
    """
    require_input(spark, path)
    df = spark.read.csv(path, multiLine=multiline, inferSchema=True, **_READ_OPTIONS)
    int_columns = [name for name, type_name in df.dtypes if type_name == "int"]
    return df.withColumns(
        {name: col(quoted(name)).cast("long") for name in int_columns}
    )


def filter_uploads_by_prefix(uploads: DataFrame, prefix: str) -> DataFrame:
    """Return the uploads whose base file name starts with `prefix`."""
    return uploads.filter(substring_index("file_name", "/", -1).startswith(prefix))


def read_headers(uploads: DataFrame) -> DataFrame:
    """Return each upload's `file_name`, `header` and non-empty `lines`, including the header line.

    The header is null if the body has no lines.
    """
    lines = array_remove(split("body", r"\r?\n"), "")
    header = transform(_split_fields(get("lines", 0)), unquote)
    return uploads.select("file_name", lines.alias("lines")).withColumn(
        "header", header
    )


def split_rows(files: DataFrame) -> DataFrame:
    """Explode each file's `lines` into one row per line, with `row_no` and `fields`.

    The header is row 0. Fields are left raw; use `unquote` to get their values.
    """
    # With an inner explode, Spark would split each body twice more to filter out empty arrays.
    rows = files.select("*", posexplode_outer("lines").alias("row_no", "line"))
    return rows.withColumn("fields", _split_fields(col("line"))).drop("lines", "line")


def parse_csv_uploads(uploads: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse uploads into data rows of `file_name`, `row_no`, the requested columns and `complete`.

    Each column resolves to its first occurrence in the file's own header. A column missing from
    the header is null and sets `complete` to false. Empty and missing fields are null; extra
    fields are ignored.
    """
    indexes = array(*[array_position("header", name) - 1 for name in column_names])
    files = read_headers(uploads).withColumns(
        {"indexes": indexes.cast("array<int>"), "complete": has_columns(column_names)}
    )
    values = [
        unquote(get("fields", col("indexes")[i])).alias(name)
        for i, name in enumerate(column_names)
    ]
    return (
        split_rows(files)
        .filter("row_no > 0")
        .select("file_name", "row_no", *values, "complete")
    )


def has_columns(column_names: Sequence[str]) -> Column:
    """Check whether a file's `header` contains all of `column_names`."""
    return size(array_except(lit(list(column_names)), "header")) == 0


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw CSV field, returning null if the value is empty."""
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '"', '""'), None)
        .when(
            field.startswith('"'),
            concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
        )
        .otherwise(field)
    )


def _split_fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))
