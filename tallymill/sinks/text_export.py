"""Export lines to a directory of text files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tallymill.functions.columns import is_first_in_partition
from tallymill.sources.text_files import BYTE_ORDER_MARK
from tallymill.storage import SUCCESS_MARKER_OPTIONS


def export_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write values as LF-terminated lines in UTF-8 part files, then add a `_SUCCESS` marker.

    Readers strip a leading U+FEFF as a byte order mark (BOM). If a file's first value starts with
    that character, an extra BOM is prepended to preserve it.

    Fails if the directory already exists, leaving it untouched.
    """
    line = col(column)
    needs_bom = is_first_in_partition() & line.startswith(BYTE_ORDER_MARK)
    output_line = when(needs_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)
    writer = lines.select(output_line.alias("value")).write.mode("errorifexists")
    writer.options(**SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=0).text(path)
