"""Ingest order files as they arrive."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.sets import union_with_source_label
from tallymill.sales.lines import (
    is_rejected,
    explode_items,
    filter_paid_records,
    with_line_gross,
)
from tallymill.sinks.batches import BatchLog
from tallymill.sources.json_arrays import read_array_parts
from tallymill.sources.order_files import (
    get_malformed_files,
    get_valid_records,
    unpack_order_files,
)
from tallymill.storage import cached
from tallymill.streaming.runner import StreamOptions, start_foreach_batch

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_LINE_SCHEMA = (
    "file_name string, record_no int, line_no int, order_id string, "
    "item_sku string, item_qty bigint, item_unit_price double"
)


class OrderIngest:
    """Routes each paid line exactly once to `accepted`, or to `rejected` if its price is negative.

    A malformed file does not stop the stream; its name is logged to `broken`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.accepted = BatchLog(spark, f"{folder}/accepted", _LINE_SCHEMA)
        self.rejected = BatchLog(spark, f"{folder}/rejected", _LINE_SCHEMA)
        self.broken = BatchLog(spark, f"{folder}/broken_files", "file_name string")

    def start(
        self, uploads: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start or resume the job on a stream of `file_name` and `body`.

        If there is no `body` column, as with `read_upload_stream`, file names are treated as
        paths and the files may be large.
        """
        process_batch = self._route if "body" in uploads.columns else self._route_files
        return start_foreach_batch(
            uploads, self._folder, process_batch, self.accepted.has, options
        )

    def read(self) -> DataFrame:
        """Read accepted and rejected lines, labeled by an `output` column."""
        outputs = {"accepted": self.accepted.read(), "rejected": self.rejected.read()}
        return union_with_source_label(outputs, "output").select(
            *self.accepted.schema.names, "output"
        )

    def _route_files(self, file_listing: DataFrame, batch_id: int) -> None:
        # Safe to collect: Spark has already listed the batch's files on the driver.
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.file_name)
            for row in file_listing.collect()
        ]
        with read_array_parts(file_listing.sparkSession, paths) as chunks:
            self._route(chunks, batch_id)

    def _route(self, uploads: DataFrame, batch_id: int) -> None:
        with cached(unpack_order_files(uploads)) as unpacked:
            self.broken.append(get_malformed_files(unpacked), batch_id)
            lines = explode_items(
                filter_paid_records(
                    get_valid_records(unpacked, self.broken.read([batch_id]))
                )
            )
            self.rejected.append(with_line_gross(lines.filter(is_rejected())), batch_id)
            self.accepted.append(
                with_line_gross(lines.filter(~is_rejected())), batch_id
            )
