"""Pre-ingestion validation of uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_and,
    col,
    count,
    desc,
    exists,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    posexplode_outer,
    size,
    when,
)

from tallymill.errors import MalformedFileError, MissingFieldError
from tallymill.functions.coercion import parse_number
from tallymill.functions.text import SPACE
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_k_per_group
from tallymill.sources.csv_files import read_headers, split_rows, unquote
from tallymill.sources.order_files import parse_order_files
from tallymill.storage import materialize

_FIELD_BY_STATUS = {"missing_qty": "qty", "missing_price": "unit_price"}


def validate_order_files(uploads: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the validation `status`, record count and line count of each order file.

    The status is the first match among `broken`, `empty`, `missing_qty`, `missing_price` and `ok`.
    A field is missing if no order line in the file has it. With `strict`, a malformed file or a
    missing field raises an error that names the file.
    """
    lines = flatten(array_compact(col("records.items")))
    status = when(isnull("records"), "broken").when(size("records") == 0, "empty")
    for missing_status, field in _FIELD_BY_STATUS.items():
        status = status.when(~exists(lines[field], isnotnull), missing_status)
    results = parse_order_files(uploads).select(
        "file_name",
        status.otherwise("ok").alias("status"),
        array_size("records").cast("long").alias("record_count"),
        array_size(lines).cast("long").alias("line_count"),
    )
    if strict:
        results = materialize(results)
        _raise_on_first_failure(results)
    return results


def _raise_on_first_failure(results: DataFrame) -> None:
    failure = (
        results.filter("status NOT IN ('ok', 'empty')").orderBy("file_name").first()
    )
    if failure is None:
        return
    if failure.status == "broken":
        raise MalformedFileError(f"Not a JSON array of orders: {failure.file_name}")
    raise MissingFieldError(
        f"{failure.file_name} has no {_FIELD_BY_STATUS[failure.status]}"
    )


def detect_type_drift(uploads: DataFrame) -> DataFrame:
    """Infer the column types of each CSV file and flag type drift across files.

    The type is `empty`, or the first of `boolean`, `integer`, `decimal` and `string` that matches
    all values. `drifts` is true if a non-empty column differs from the most common type for that
    column name, meaning schema inference would read this file differently from the others.
    """
    value = col("value")
    type_checks = {
        "boolean": value.rlike(rf"(?i)\A{SPACE}*(?:true|false){SPACE}*\z"),
        "integer": value.rlike(rf"\A{SPACE}*[+-]?[0-9]+{SPACE}*\z"),
        "decimal": value.isNull() | parse_number(value).isNotNull(),
    }
    inferred_type = when(count(value) == 0, "empty")
    for type_name, condition in type_checks.items():
        inferred_type = inferred_type.when(bool_and(condition), type_name)
    column_types = materialize(
        split_rows(read_headers(uploads))
        .select("*", posexplode_outer("header").alias("index", "column_name"))
        .filter("index IS NOT NULL")
        .withColumn("value", when(col("row_no") > 0, unquote(get("fields", "index"))))
        .groupBy("file_name", (col("index") + 1).alias("column_no"), "column_name")
        .agg(
            count(value).alias("filled"),
            inferred_type.otherwise("string").alias("inferred_type"),
        )
        .fillna({"column_name": ""})
    )
    type_counts = (
        column_types.filter("filled > 0")
        .groupBy("column_name", "inferred_type")
        .count()
    )
    most_common_types = top_k_per_group(
        type_counts, ["column_name"], [desc("count"), "inferred_type"], 1
    ).select("column_name", col("inferred_type").alias("usual_type"))
    return lookup_join(column_types, most_common_types, "column_name", "left").select(
        *column_types.columns,
        expr("filled > 0 AND inferred_type != usual_type").alias("drifts"),
    )
