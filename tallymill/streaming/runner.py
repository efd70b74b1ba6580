"""Streaming sources and micro-batch execution.

Orders can arrive weeks late and late data must not be dropped, so no stream uses a watermark.
State therefore grows with the number of keys and is kept on disk in RocksDB, not on the heap.

Spark checkpoints the input offsets of each batch ID, and every output is written under that ID.
Writes are thus idempotent: a batch replayed after a restart only completes its missing outputs.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallymill.errors import CheckpointMismatchError
from tallymill.session import changed_settings
from tallymill.storage import (
    list_matching_paths,
    read_small_file,
    write_folder_metadata,
    read_folder_metadata,
)

# State store defaults; the session configuration takes precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor keeps one write buffer per state partition.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

ROWS_PER_PARTITION = 400_000


@dataclass(frozen=True)
class StreamOptions:
    """Execution options for a streaming query.

    Attributes:
        interval: Trigger interval, such as `1 minute`. If unset, the query processes all
            available data and stops, which suits scheduled jobs.
        state_partitions: Number of state partitions, which cannot change after the first run.
            Defaults to the session's number of shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


def estimate_state_partitions(spark: SparkSession, expected_rows: int) -> int:
    """Estimate `state_partitions` from the total number of rows expected in a stream.

    Each task sorts its partition of a batch, and Spark cannot repartition state later. The
    estimate therefore scales with the row count; the core count is only a lower bound.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(expected_rows / ROWS_PER_PARTITION),
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the text files that land in a folder."""
    return _build_stream_reader(spark, files_per_batch).text(folder)


def read_upload_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_name` of each non-empty file that lands in a folder."""
    file_schema = "path string, modificationTime timestamp, length long, content binary"
    files_df = _build_stream_reader(spark, files_per_batch).load(
        folder, "binaryFile", file_schema
    )
    return files_df.select(col("path").alias("file_name"))


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    is_written: Callable[[int], bool],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each batch of new or updated rows to `write_batch`.

    Resumes from `<folder>/checkpoint`. Raises `CheckpointMismatchError` if the existing outputs
    were not written with that checkpoint.
    """
    spark = stream.sparkSession
    _require_matching_checkpoint(spark, folder, is_written)

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        write_folder_metadata(spark, folder, "query_id", _read_query_id(spark, folder))
        if is_written(batch_id):
            # The state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with changed_settings(spark, settings):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(write_idempotently)
            .start()
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    `dropDuplicates` would shuffle all duplicates of a row to one task. An aggregation combines
    them before the shuffle, and a row is new if it was first and last seen in the same batch.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _require_matching_checkpoint(
    spark: SparkSession, folder: str, is_written: Callable[[int], bool]
) -> None:
    """Raise if new input could reuse a written batch ID and be mistaken for a replay."""
    offset_paths = list_matching_paths(spark, f"{folder}/checkpoint/offsets/[0-9]*")
    next_batch_id = max(
        (int(path.rpartition("/")[2]) + 1 for path in offset_paths), default=0
    )
    stored_query_id = read_folder_metadata(spark, folder, "query_id")
    if is_written(next_batch_id) or (
        stored_query_id
        and not (offset_paths and stored_query_id == _read_query_id(spark, folder))
    ):
        raise CheckpointMismatchError(
            f"The outputs in {folder} do not belong to its checkpoint. "
            "Restore the checkpoint, or start again in a new folder."
        )


def _read_query_id(spark: SparkSession, folder: str) -> str:
    return json.loads(read_small_file(spark, f"{folder}/checkpoint/metadata"))["id"]


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.options(**reader_options)
