"""CSV exports for spreadsheets and other systems.

An export is a directory of part files, each with a header, whose names sort in row order. A small
export has a single part file. Each write overwrites the entire previous export, so no stale
files remain.

Rows are serialized and parsed with column expressions, because Spark's built-in CSV writer and
reader would alter line breaks inside fields.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    when,
)
from pyspark.sql.types import FractionalType

from tallymill.functions.columns import is_first_in_partition, quoted
from tallymill.functions.formatting import format_money
from tallymill.sources.csv_files import unquote
from tallymill.sources.text_files import BYTE_ORDER_MARK
from tallymill.storage import materialize, named_files, get_size_in_bytes

_LINE_END = "\r\n"
# Matches one row up to its CRLF, allowing line breaks inside quoted fields.
_ROW_PATTERN = r'((?:[^"\r]++|"[^"]*+")*+)\r\n'
# Maps encodings that write a byte order mark (BOM) to the encoding of the content after it.
_ENCODING_AFTER_BOM = {"utf-8-sig": "utf-8", "utf-16": "utf-16le"}


@dataclass(frozen=True)
class CsvFormat:
    """Format options for CSV exports.

    Nulls are written as empty fields, fields are quoted only when needed, and lines end in CRLF.
    Text is never altered: a character that cannot be encoded fails the export.
    """

    separator: str = ";"
    encoding: str = "utf-8"
    money_places: int = 2

    @property
    def charset(self) -> str:
        """The encoding of a single line, without a BOM."""
        return _ENCODING_AFTER_BOM.get(self.encoding.lower(), self.encoding)


def export_csv(
    df: DataFrame, path: str, csv: CsvFormat = CsvFormat(), order: Sequence[str] = ()
) -> None:
    """Export `df` as CSV, sorted by `order` if given. If it is empty, write only the header."""
    spark = df.sparkSession
    header = _format_header(df, csv)
    rows = df.orderBy(*order) if order else df.hint("rebalance")
    lines = _encode_lines(
        csv, when(is_first_in_partition(), header), _format_row(df, csv)
    )
    _writer(rows.select(lines), csv).text(path)
    if not get_size_in_bytes(spark, path):
        _writer(
            spark.range(1, numPartitions=1).select(_encode_lines(csv, header)), csv
        ).text(path)


def export_partitioned_csv(
    df: DataFrame, path: str, name: Column, csv: CsvFormat, order: Sequence[str]
) -> None:
    """Write one sorted file for each value of `name`, under `<path>/file=<name>`.

    One task writes each file, so this is meant for aggregated reports, not for raw rows.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    is_first = row_number().over(Window.partitionBy("file").orderBy(*order)) == 1
    lines = _encode_lines(
        csv, when(is_first, _format_header(df, csv)), _format_row(df, csv)
    )
    partitioned = df.withColumn("file", name).repartition(num_partitions, "file")
    _writer(partitioned.select("file", lines), csv).partitionBy("file").text(path)


def export_csv_files(
    df: DataFrame, folder: str, name: Column, csv: CsvFormat, order: Sequence[str]
) -> None:
    """Like `export_partitioned_csv`, but write standalone files at `<folder>/<name>.csv`.

    Each file atomically replaces any file of the same name. Other files are left untouched.
    """
    with named_files(df.sparkSession, folder) as staging_path:
        export_partitioned_csv(df, staging_path, concat(name, lit(".csv")), csv, order)


def read_export(
    spark: SparkSession, path: str, columns: Sequence[str], csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read every export or standalone file at `path` as string columns, with its name in `file`."""
    separator = re.escape(csv.separator)
    field_pattern = rf'(?s){separator}((?:"[^"]*+")*+(?:(?!{separator}).)*+)'
    fields = regexp_extract_all(
        concat(lit(csv.separator), "line"), lit(field_pattern), 1
    )
    values = [
        unquote(get("fields", index)).alias(name) for index, name in enumerate(columns)
    ]
    return (
        _read_data_rows(spark, [path], csv)
        .withColumn("fields", fields)
        .select(*values, "file")
    )


def read_export_lines(
    spark: SparkSession, paths: Sequence[str], csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read the data rows of every export under `paths` as text: `file`, `line_no`, `line`."""
    rows = materialize(_read_data_rows(spark, paths, csv))
    offset = F.sum("count").over(Window.partitionBy("file").orderBy("path")) - col(
        "count"
    )
    part_offsets = (
        rows.groupBy("file", "path").count().select("path", offset.alias("start"))
    )
    return rows.join(part_offsets, "path").selectExpr(
        "file", "start + index AS line_no", "line"
    )


def _read_data_rows(
    spark: SparkSession, paths: Sequence[str], csv: CsvFormat
) -> DataFrame:
    rows = regexp_extract_all(decode("content", csv.charset), lit(_ROW_PATTERN), 1)
    name = regexp_extract("path", "([^/=]+)(?:/part-[^/]+)?$", 1)
    return (
        spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        .withColumn("file", name)
        .select("file", "path", posexplode_outer(rows).alias("index", "line"))
        .filter("index > 0")
    )


def _format_header(df: DataFrame, csv: CsvFormat) -> Column:
    bom = BYTE_ORDER_MARK if csv.charset != csv.encoding else ""
    return concat(lit(bom), _format_line([lit(name) for name in df.columns], csv))


def _format_row(df: DataFrame, csv: CsvFormat) -> Column:
    values = [
        (
            format_money(quoted(field.name), csv.money_places)
            if isinstance(field.dataType, FractionalType)
            else col(quoted(field.name)).cast("string")
        )
        for field in df.schema
    ]
    return _format_line([coalesce(value, lit("")) for value in values], csv)


def _format_line(values: Sequence[Column], csv: CsvFormat) -> Column:
    # Also quote an empty field in a single-column row, or readers would skip it as a blank line.
    quote_pattern = r'["\r\n]' if len(values) > 1 else r'["\r\n]|\A\z'

    def quote_if_needed(value: Column) -> Column:
        escaped = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(
            value.contains(csv.separator) | value.rlike(quote_pattern), escaped
        ).otherwise(value)

    return concat_ws(csv.separator, *map(quote_if_needed, values))


def _encode_lines(csv: CsvFormat, *lines: Column) -> Column:
    """Concatenate and encode the non-null lines. The text writer outputs string bytes unchanged."""
    return (
        encode(concat_ws(_LINE_END, *lines), csv.charset).cast("string").alias("value")
    )


def _writer(lines: DataFrame, csv: CsvFormat) -> DataFrameWriter:
    return lines.write.mode("overwrite").options(
        lineSep=_LINE_END,
        encoding=csv.charset,
        maxRecordsPerFile=0,
        partitionOverwriteMode="static",
    )
