"""Streaming jobs that each maintain one aggregate table.

Each job owns a folder with its table and its checkpoint. `start` takes a streaming DataFrame, and
`read` can be called at any time to get the table as of the last completed batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, hour, lit, size
from pyspark.sql.streaming import StreamingQuery

from tallymill import schemas
from tallymill.analytics.words import Words, count_words
from tallymill.functions.coercion import (
    coerce_amount,
    coerce_quantity,
    is_negative,
    parse_time,
)
from tallymill.functions.columns import fingerprint
from tallymill.operators.dedup import keep_first_with_count
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.lines import line_value, filter_paid_records
from tallymill.sales.orders import RECORD_SORT_COLUMNS
from tallymill.sales.refunds import compute_refund_totals
from tallymill.sinks.keyed_tables import KeyedTable
from tallymill.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    start_foreach_batch,
)


class UpsertStream(ABC):
    """A streaming aggregation that upserts only its changed rows into a table."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Define the aggregation over the input stream."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch of results into the table."""
        self.table.merge(batch_df, batch_id)

    def start(
        self, stream: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        aggregated_df = self.aggregate(stream)
        return start_foreach_batch(
            aggregated_df, self._folder, self.store, self.table.has, options
        )

    def read(self) -> DataFrame:
        """Read the table."""
        return decimals_to_doubles(self.table.read())


class EarliestRecordStream(UpsertStream):
    """The earliest record per order, regardless of arrival order, and the order's record count."""

    schema = (
        "order_id string, record_id bigint, customer_id string, channel string, "
        "created_at string, payment_status string, copies bigint"
    )
    keys = ("order_id",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return keep_first_with_count(
            stream.drop("items"), self.keys, RECORD_SORT_COLUMNS, "copies"
        )


class RefundTotalsStream(UpsertStream):
    """Refund count and total refund amount per order."""

    schema = "order_id string, refund_count bigint, unreadable_count bigint, refunds_eur decimal(38,6)"
    keys = ("order_id",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return compute_refund_totals(stream)


class WordCountStream(UpsertStream):
    """Running word counts over the input lines, ignoring case and punctuation."""

    schema = "word string, count bigint"
    keys = ("word",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return count_words(stream, Words.ASCII)


class HourlySalesStream(UpsertStream):
    """Paid record count, rejected line count and gross revenue by day, hour and channel.

    Exact duplicates count once. The state store holds a fingerprint of each record seen, and
    the new records in each batch are added to the stored hourly totals.
    """

    schema = (
        "day date, hour int, channel string, "
        "record_count bigint, rejected_lines bigint, gross_revenue_eur decimal(38,6)"
    )
    keys = ("day", "hour", "channel")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        items = coalesce("items", array())
        rejected_items = F.filter(items, lambda item: is_negative(item["unit_price"]))
        return deduplicate_stream(
            filter_paid_records(stream)
            .withColumn("time", parse_time("created_at"))
            .filter("time IS NOT NULL")
            .select(
                fingerprint(*schemas.ORDER.names).alias("content"),
                col("time").cast("date").alias("day"),
                hour("time").alias("hour"),
                "channel",
                size(rejected_items).alias("rejected_lines"),
                F.aggregate(items, lit(0).cast("decimal(38,6)"), _add_valid_line).alias(
                    "gross_revenue_eur"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.withColumn("record_count", lit(1))
        self.table.add(increments_df, batch_id, while_counted="record_count")


def _add_valid_line(total: Column, item: Column) -> Column:
    non_negative_price = greatest(coerce_amount(item["unit_price"]), lit(0))
    return total + line_value(coerce_quantity(item["qty"]), non_negative_price)
