"""Schema inference for JSON order files.

A reader that infers types widens a field to string as soon as one file quotes its numbers. This
audit shows where that happens and which upstream fields the declared schema ignores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_prepend,
    coalesce,
    col,
    count,
    explode_outer,
    from_json,
    get,
    inline,
    left,
    lit,
    map_entries,
    map_keys,
    nullif,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
)

from tallymill.sources.order_files import STRICT_JSON_OPTIONS, parse_order_files

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Captures a quoted field name, only the quotes of any other string, or a number's first digit.
_TOKEN = rf'(")(?:({_STRING_BODY})(?="\s*+:)|{_STRING_BODY})(")|-?([0-9])[0-9.eE+-]*+'
_JSON_TYPE_BY_FIRST_CHAR = {
    "": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def infer_order_schema(uploads: DataFrame) -> DataFrame:
    """Count values by JSON type (`kind`) for each order and item `field` in all well-formed files.

    If an object has duplicate keys, the last value is used. A field's `inferred_type` is its only
    non-null type, or `string` if it has several or none.
    """
    # Blank out string values so that a value's first character identifies its JSON type.
    normalized_json = regexp_replace("body", _TOKEN, "$1$2$3$4")
    orders = (
        parse_order_files(uploads)
        .filter("records IS NOT NULL")
        .select(
            "file_name",
            explode_outer(_parse_object_array(normalized_json)).alias("order"),
        )
    )
    items = get(F.filter("order", lambda entry: entry["key"] == "items"), 0)["value"]
    objects = array_prepend(coalesce(_parse_object_array(items), array()), col("order"))
    counts_by_file = (
        orders.select("file_name", posexplode_outer(objects).alias("place", "entries"))
        .select("file_name", "place", inline("entries"))
        .groupBy(
            when(col("place") == 0, "order").otherwise("item").alias("level"),
            col("key").alias("field"),
            _infer_json_type(col("value")).alias("kind"),
            "file_name",
        )
        .count()
    )
    field_window = Window.partitionBy("level", "field")
    json_type = nullif(col("kind"), lit("null"))
    inferred_type = when(
        count(json_type).over(field_window) == 1, F.max(json_type).over(field_window)
    )
    return (
        counts_by_file.groupBy("level", "field", "kind")
        .agg(
            F.sum("count").alias("value_count"),
            count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("inferred_type", inferred_type.otherwise("string"))
    )


def _parse_object_array(json_array: Column) -> Column:
    """Parse a JSON array of objects into arrays of `key`/`value` entries, deduplicated by key."""

    def deduplicate_entries(fields: Column) -> Column:
        keys = map_keys(fields)
        entries = map_entries(fields)

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return array_position(reverse(keys), entry["key"]) == size(keys) - index

        has_duplicate_keys = size(array_distinct(keys)) < size(keys)
        return when(
            has_duplicate_keys, F.filter(entries, is_last_occurrence)
        ).otherwise(entries)

    parsed = from_json(json_array, "array<map<string, string>>", STRICT_JSON_OPTIONS)
    return transform(parsed, deduplicate_entries)


def _infer_json_type(value: Column) -> Column:
    first_char = left(value, lit(1))
    type_cases = [
        when(first_char == char, json_type)
        for char, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
    ]
    return coalesce(when(value.isNull(), "null"), *type_cases, lit("number"))
