"""Read files that each contain one JSON array of objects, in chunks of bounded size.

Spark's multiline JSON reader loads all records of a file at once, ignores content after the array,
and rereads the file system for the text of every unquoted number. This module instead reads a large
file as `}`-delimited fragments and chunks it where the braces outside strings are balanced. Each
input split tracks its own nesting depth, starting from the totals of the preceding splits.

The file is scanned three times rather than copied: for those totals, for the records that span
split boundaries, and for all other records. Only the boundary records are stored and shuffled.

Compressed files are measured by their uncompressed size, which requires one more scan.

Each chunk is wrapped as a standalone array. A file is valid if and only if all its chunks are.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    when,
)

from tallymill.functions.columns import zero_if_null
from tallymill.operators.reshape import has_rows
from tallymill.session import changed_settings
from tallymill.sources import json_splits
from tallymill.sources.json_splits import SPLIT_KEY_COLUMNS, SplitStartState
from tallymill.sources.records import from_records
from tallymill.sources.text_files import BYTE_ORDER_MARK
from tallymill.storage import materialized

# Files up to this size are read whole. Larger files are divided into smaller chunks.
WHOLE_FILE_BYTES = 32 << 20
PART_BYTES = 256 << 10

_COMPRESSED_FILE_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zstd?)\z"
# Most compressed files are not splittable, so more tasks are needed to balance the load.
_COMPRESSED_TASKS_PER_CORE = 4
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_SCHEMA = "file_name string, split_start long, file_size long"
_SPLIT_STATS_SCHEMA = (
    f"{_SPLIT_SCHEMA}, bytes long, quotes long, depths array<long>, opens_array boolean"
)
_SPLIT_BOUNDARIES_SCHEMA = f"{_SPLIT_SCHEMA}, records long, head binary, tail binary"
_INNER_CHUNKS_SCHEMA = f"{_SPLIT_SCHEMA}, body binary, records_before long"


@contextmanager
def read_array_parts(spark: SparkSession, paths: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the chunks of the matching files as `file_name`, `body` and `records_before`.

    Use the result within the `with` block. If records precede a chunk, its body starts with an
    empty object as a placeholder for them. Spark skips zero-byte files.
    """
    uncompressed_sizes = _find_large_compressed_files(spark, paths)
    path = col("_metadata.file_path")
    is_small = (col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~path.isin(
        list(uncompressed_sizes)
    )
    text = col("value")
    file_name = path.alias("file_name")
    small_files = spark.read.text(list(paths), wholetext=True).filter(is_small)
    large_files = spark.read.text(list(paths), lineSep="}").filter(~is_small)
    small_bodies = small_files.select(
        file_name,
        substr(text, text.startswith(BYTE_ORDER_MARK).cast("int") + 1).alias("body"),
        lit(0).alias("records_before"),
    )
    if not has_rows(large_files):
        yield small_bodies
        return
    fragments = large_files.select(
        file_name,
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_size").alias("file_size"),
        text.cast("binary"),
    )
    # Pin the partition count. Splits otherwise depend on the number of cores, which may change
    # between scans.
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = (
        num_cores * _COMPRESSED_TASKS_PER_CORE if uncompressed_sizes else num_cores
    )
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(num_tasks)
    with changed_settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions}):
        starts, malformed_files = _compute_split_start_states(
            fragments, uncompressed_sizes
        )
        with materialized(
            fragments.mapInArrow(
                partial(json_splits.edges, starts), _SPLIT_BOUNDARIES_SCHEMA
            )
        ) as boundaries:
            malformed_bodies = from_records(
                spark, [(name, "", 0) for name in malformed_files], small_bodies.schema
            )
            yield small_bodies.unionByName(
                _build_chunks(fragments, starts, boundaries)
            ).unionByName(malformed_bodies)


def _find_large_compressed_files(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, int]:
    """Return the uncompressed size in bytes of each compressed file too large to read whole."""
    # Use `{` as the delimiter here so that a `}` at the very end of a file is counted.
    sizes = (
        spark.read.text(list(paths), lineSep="{")
        .filter(col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN))
        .select("_metadata.file_path", octet_length("value").alias("bytes"))
        .groupBy("file_path")
        .agg((F.sum("bytes") + count("*") - 1).alias("bytes"))
    )
    return dict(sizes.filter(col("bytes") > WHOLE_FILE_BYTES).collect())


def _compute_split_start_states(
    fragments: DataFrame, uncompressed_sizes: Mapping[str, int]
) -> tuple[dict[tuple, SplitStartState], list[str]]:
    """Compute each split's start state from per-split statistics, and list the malformed files.

    A file that is not an array, or has an unclosed quote or brace, may have no record boundary to
    chunk at. It is not read again and is represented by one empty body, which is also malformed.
    """
    split_stats = sorted(
        fragments.mapInArrow(json_splits.totals, _SPLIT_STATS_SCHEMA).collect()
    )
    starts, malformed_files = {}, []
    for name, group in groupby(split_stats, lambda split: split.file_name):
        splits, file_starts, quotes, depth = list(group), {}, 0, 0
        for split in splits:
            file_starts[split[: len(SPLIT_KEY_COLUMNS)]] = SplitStartState(
                quotes, depth, split is splits[-1]
            )
            quotes, depth = quotes + split.quotes, depth + split.depths[quotes % 2]
        # The reader strips each `}` and any byte order mark, so only the file size shows whether
        # the last fragment ended in `}`. That fragment counts as closing a brace either way.
        unread_bytes = uncompressed_sizes.get(name, splits[0].file_size) - sum(
            split.bytes for split in splits
        )
        ends_in_brace = unread_bytes in (0, len(BYTE_ORDER_MARK.encode()))
        if (
            splits[0].opens_array
            and quotes % 2 == 0
            and depth == -1
            and not ends_in_brace
        ):
            starts |= file_starts
        else:
            malformed_files.append(name)
    return starts, malformed_files


def _build_chunks(
    fragments: DataFrame, starts: dict[tuple, SplitStartState], boundaries: DataFrame
) -> DataFrame:
    """Chunk the interior of each split and reassemble the records that span split boundaries."""
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    preceding_count = F.sum("records").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record_offsets = boundaries.select(
        *SPLIT_KEY_COLUMNS, zero_if_null(preceding_count).alias("before")
    )
    offset_by_split = {
        split[: len(SPLIT_KEY_COLUMNS)]: split.before
        for split in record_offsets.collect()
    }
    build_inner_chunks = partial(
        json_splits.inner_parts, starts, offset_by_split, PART_BYTES
    )

    head_and_tail = expr(
        "stack(2, before, string(head), before + records, string(tail))"
    )
    body = concat_ws(
        "",
        when(col("records_before") > 0, "[{}"),
        sort_array(collect_list(struct("split_start", "text")))["text"],
    )
    boundary_chunks = (
        boundaries.join(record_offsets, list(SPLIT_KEY_COLUMNS))
        .select(
            "file_name", "split_start", head_and_tail.alias("records_before", "text")
        )
        .groupBy("file_name", "records_before")
        .agg(body.alias("body"))
    )
    columns = [
        "file_name",
        col("body").cast("string"),
        col("records_before").cast("int"),
    ]
    return (
        fragments.mapInArrow(build_inner_chunks, _INNER_CHUNKS_SCHEMA)
        .select(columns)
        .union(boundary_chunks.select(columns))
    )
