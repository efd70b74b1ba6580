"""Load order files, each expected to contain one JSON array of order records.

A file is valid if it is exactly one well-formed array of objects whose `items` are absent, null or
an array of objects and nulls. Any other file is malformed and yields no records, not even those
before the error, because a partial upload could be mistaken for a low-volume day.

Input is either files on disk, with large files read in chunks, or uploads: rows of `file_name` and
`body`. Missing fields are null, unknown fields are ignored, and unquoted numbers keep their
original text.
"""

import uuid
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    get,
    inline_outer,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallymill import schemas
from tallymill.errors import MalformedFileError
from tallymill.operators.joins import lookup_join
from tallymill.sources.json_arrays import read_array_parts
from tallymill.sources.records import from_records
from tallymill.sources.text_files import require_input
from tallymill.storage import count_matches, materialize, list_empty_files

# Accept only standard JSON and lift the parser's limits on value size.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

_MAX_FILE_NAMES_IN_ERROR = 10
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def parse_order_files(uploads: DataFrame) -> DataFrame:
    """Add a parsed `records` array to each upload, or null if the upload is malformed."""
    # `from_json` accepts a single object as an array and ignores anything after the first value.
    # To detect both, wrap the body in an outer array, followed by a random sentinel. The body is
    # exactly one complete array only if the sentinel is the outer array's second element.
    sentinel = f"seal_{uuid.uuid4().hex}"
    prefix = f'{{"{sentinel}":['
    suffix = f',[{{"order_id":"{sentinel}"}}]]}}'
    wrapped_body = concat(lit(prefix), _quote_numbers("body"), lit(suffix))
    envelope_schema = (
        StructType()
        .add(sentinel, ArrayType(ArrayType(schemas.ORDER)))
        .add("damage", "string")
    )
    envelope = from_json(
        wrapped_body,
        envelope_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )
    records = get(sentinel, 0)
    trailer = get(sentinel, 1)
    is_valid = (
        isnull("damage")
        & (get(trailer, 0)["order_id"] == sentinel)
        & forall(records, lambda record: record.isNotNull())
    )
    # Expanding the struct with a generator stops downstream filters from parsing the body again.
    parsed = uploads.select("*", inline_outer(array(envelope)))
    return parsed.select(*uploads.columns, when(is_valid, records).alias("records"))


def unpack_order_files(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per record, with a 1-based `record_no` within each file.

    Every body produces at least one row, whose `broken` column flags it as malformed or not.
    `record_no` is null for rows without a record. Also accepts chunks from `read_array_parts`.
    """
    if "records_before" not in uploads.columns:
        uploads = uploads.withColumn("records_before", lit(0))
    offset = col("records_before")
    index = col("index")
    record_no = when(offset == 0, index + 1).when(index > 0, offset + index)
    records = posexplode_outer("records").alias("index", "record")
    return (
        parse_order_files(uploads)
        .withColumn("broken", isnull("records"))
        .select("file_name", "broken", offset, records)
        .select("file_name", "broken", record_no.alias("record_no"), "record.*")
    )


def get_valid_records(
    unpacked: DataFrame, malformed_files: DataFrame | None = None
) -> DataFrame:
    """Return the valid records of unpacked files. Chunked files require `malformed_files`."""
    records = unpacked.filter("record_no IS NOT NULL").drop("broken")
    return (
        records
        if malformed_files is None
        else lookup_join(records, malformed_files, "file_name", "left_anti")
    )


def get_malformed_files(unpacked: DataFrame) -> DataFrame:
    """Return the distinct `file_name` of each malformed file in `unpacked`."""
    return unpacked.filter("broken").select("file_name").distinct()


def load_order_records(
    uploads: DataFrame, *, broken_dir: str | None = None
) -> DataFrame:
    """Parse the uploads once and return the records of all valid files.

    The names of malformed files are written to `broken_dir`. If it is not set, the load is
    strict and a malformed file raises `MalformedFileError`.
    """
    unpacked = materialize(unpack_order_files(uploads))
    _set_aside(get_malformed_files(unpacked), broken_dir)
    return get_valid_records(unpacked)


def load_order_files(
    spark: SparkSession, pattern: str, *, broken_dir: str | None = None
) -> DataFrame:
    """Like `load_order_records`, but for files on disk that match a glob pattern."""
    require_input(spark, pattern)
    with read_array_parts(spark, [pattern]) as chunks:
        unpacked = materialize(unpack_order_files(chunks))
    malformed_files = get_malformed_files(unpacked)
    num_files_read = (
        unpacked.filter("coalesce(record_no, 1) = 1")
        .select("file_name")
        .distinct()
        .count()
    )
    if num_files_read != count_matches(spark, pattern):
        malformed_files = malformed_files.union(
            from_records(
                spark, list_empty_files(spark, pattern), malformed_files.schema
            )
        )
    _set_aside(malformed_files, broken_dir)
    return get_valid_records(
        unpacked, materialize(malformed_files) if broken_dir else None
    )


def strip_common_file_prefix(records: DataFrame) -> DataFrame:
    """Strip the common prefix from all file names, preserving their sort order.

    A full path is often longer than the rest of an order, and is sorted and shuffled with each row.
    """
    min_name, max_name = records.agg(F.min("file_name"), F.max("file_name")).first()
    prefix = commonprefix([min_name or "", max_name or ""])
    return records.withColumn("file_name", substr("file_name", lit(len(prefix) + 1)))


def _set_aside(malformed_files: DataFrame, broken_dir: str | None) -> None:
    if broken_dir:
        malformed_files.write.mode("overwrite").text(broken_dir)
    elif names := [
        row.file_name
        for row in malformed_files.orderBy("file_name").take(_MAX_FILE_NAMES_IN_ERROR)
    ]:
        raise MalformedFileError(f"Not a JSON array of orders: {', '.join(names)}")


def _quote_numbers(body_column: str) -> Column:
    """Quote numeric literals in the declared fields so `from_json` does not parse them as doubles.

    A quote directly after a letter always closes a string, so no match can fall inside one.
    """
    field_pattern = "|".join(
        [*schemas.ORDER_HEADER, *schemas.ITEM.names, r"\w*+(?:\\u\w++)++"]
    )
    return regexp_replace(
        body_column,
        rf'("(?:{field_pattern})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})',
        '$1"$2"',
    )
