"""Incrementally update the daily report from order and refund streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill import schemas
from tallymill.operators.sets import union_with_source_label
from tallymill.sales.lines import get_rejected_lines
from tallymill.sales.live_report import LiveReport
from tallymill.sales.orders import Keep
from tallymill.sinks.batches import BatchLog
from tallymill.storage import materialized
from tallymill.streaming.runner import StreamOptions, start_foreach_batch

_REJECTED_LINE_SCHEMA = (
    "order_id string, customer_id string, channel string, created_at string, "
    "payment_status string, item_sku string, item_qty bigint, item_unit_price double"
)


class DailyReportStream:
    """Merges order and refund streams into a `LiveReport` and appends rejected lines to `rejects`.

    A refund may arrive before its order. A late-arriving duplicate that sorts earlier retracts
    the contribution of the record it replaces.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: Keep = Keep.FIRST_LINE):
        self._folder = folder
        self.report = LiveReport(spark, folder, keep)
        self.rejects = BatchLog(spark, f"{folder}/rejects_items", _REJECTED_LINE_SCHEMA)

    def start(
        self,
        order_records: DataFrame,
        refunds: DataFrame,
        customers: DataFrame,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        """Start or resume the job. `customers` is a static table, snapshotted on the first start.

        Both streams run as one query so that they share batch IDs.
        """
        self.report.fix_customers(customers)
        events = union_with_source_label(
            {"order": order_records, "refund": refunds}, "kind"
        )
        return start_foreach_batch(
            events, self._folder, self._merge, self.report.has, options
        )

    def read(self) -> DataFrame:
        """Read the report as of the last completed batch."""
        return self.report.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize as Parquet so each step reads only the rows and columns it needs, in splits of
        # bounded size. A cached block is many times the size of its files and is read in full.
        with materialized(batch_df) as events:
            order_records = events.filter("kind = 'order'").select(
                schemas.ORDER_RECORD.names
            )
            refunds = events.filter("kind = 'refund'").select(schemas.REFUND.names)
            self.rejects.append(get_rejected_lines(order_records), batch_id)
            self.report.merge(batch_id, order_records, refunds)
