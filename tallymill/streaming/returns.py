"""Match streaming refunds to purchases, regardless of arrival order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.coercion import coerce_amount, parse_date
from tallymill.operators.joins import lookup_join
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.operators.sets import union_by_name
from tallymill.sales.lines import filter_paid_records
from tallymill.session import run_together
from tallymill.sinks.batches import BatchLog, WeeklyHistory
from tallymill.storage import materialized
from tallymill.streaming.runner import StreamOptions, start_foreach_batch

_PURCHASE_SCHEMA = "order_id string, order_date date"
_REFUND_SCHEMA = "order_id string, refund_date date, amount_eur double"


class RefundMatchStream:
    """Appends one row per refund-purchase pair with the same order ID within the return period.

    A purchase is a distinct order ID and date among the paid records. Either side may arrive
    arbitrarily late, so both are retained indefinitely. History is stored as Parquet because a
    stream-stream join's state would send all refunds of an order to a single task.
    """

    def __init__(self, spark: SparkSession, folder: str, return_days: int = 30):
        self._folder = folder
        self._return_days = return_days
        self._purchases = WeeklyHistory(
            spark, f"{folder}/purchases", _PURCHASE_SCHEMA, "order_date"
        )
        self._refunds = WeeklyHistory(
            spark, f"{folder}/refunds", _REFUND_SCHEMA, "refund_date"
        )
        self.pairs = BatchLog(
            spark,
            f"{folder}/pairs",
            "order_id string, order_date date, refund_date date, delay_days int, amount_eur double",
        )

    def start(
        self,
        order_records: DataFrame,
        refunds: DataFrame,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        """Start or resume the job on streams of order records and refunds."""
        event_date = parse_date("created_at")
        events = union_by_name(
            filter_paid_records(order_records).select(
                "order_id", event_date.alias("order_date")
            ),
            refunds.select(
                "order_id",
                event_date.alias("refund_date"),
                coerce_amount("amount").alias("amount_eur"),
            ),
        ).filter("order_id IS NOT NULL")
        return start_foreach_batch(
            events, self._folder, self._match, self.pairs.has, options
        )

    def read(self) -> DataFrame:
        """Read all pairs written so far."""
        return self.pairs.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(decimals_to_doubles(batch_df)) as events:
            weeks = self._weeks_in_reach(events)
            old_purchases = self._purchases.before(batch_id, weeks)
            old_refunds = self._refunds.before(batch_id, weeks)
            new_refunds = events.filter("refund_date IS NOT NULL").select(
                old_refunds.columns
            )
            join_keys = old_purchases.columns
            batch_purchases = (
                events.filter("order_date IS NOT NULL").select(join_keys).distinct()
            )
            # Semi-joining the history to a small batch first lets Spark scan it without a shuffle.
            seen_purchases = old_purchases.join(batch_purchases, join_keys, "left_semi")
            with materialized(
                batch_purchases.join(seen_purchases, join_keys, "left_anti")
            ) as new_purchases:
                run_together(
                    events.sparkSession,
                    lambda: self._refunds.store(new_refunds, batch_id),
                    lambda: self._purchases.store(new_purchases, batch_id),
                )
                # Emit each pair once: new refunds join all purchases, old refunds only new ones.
                pairs = self._pair(new_refunds, old_purchases.union(new_purchases))
                self.pairs.append(
                    pairs.union(self._pair(old_refunds, new_purchases)), batch_id
                )

    def _weeks_in_reach(self, events: DataFrame) -> set[int]:
        """Return the weeks within the return period of any date in the batch.

        An outlier date adds only the few weeks around it. The range of valid dates bounds the
        size of the result.
        """
        week = WeeklyHistory.week_of(coalesce("order_date", "refund_date")).alias(
            "week"
        )
        max_offset = math.ceil(self._return_days / 7)
        batch_weeks = events.select(week).dropna().distinct().collect()
        return {
            row.week + offset
            for row in batch_weeks
            for offset in range(-max_offset, max_offset + 1)
        }

    def _pair(self, refunds: DataFrame, purchases: DataFrame) -> DataFrame:
        return (
            lookup_join(refunds, purchases, "order_id")
            .withColumn("delay_days", datediff("refund_date", "order_date"))
            .filter(col("delay_days").between(0, self._return_days))
        )
