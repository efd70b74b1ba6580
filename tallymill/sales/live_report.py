"""A persisted daily report, updated incrementally with late-arriving orders and refunds.

Each batch passes through three keyed tables. Each table updates only the affected keys and emits
its changes downstream as signed rows: retractions of old values and insertions of new ones.

1. `orders` holds each order's earliest line and its refunds, regardless of arrival order.
2. `customer_days` aggregates orders by customer, date and channel. Inserts and deletes in this
   table drive the report's distinct customer count.
3. `daily_city_sales` is the report.

Each step reads the previous step's persisted output and is skipped if already complete, so an
interrupted merge can be resumed by rerunning it. If it completed the first step, the next merge
also resumes it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallymill.functions.columns import zero_if_null
from tallymill.operators.dedup import build_sort_key
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.customers import get_customer_cities
from tallymill.sales.orders import RECORD_SORT_COLUMNS, Keep, compute_order_totals
from tallymill.sales.refunds import compute_refund_totals
from tallymill.sales.report import (
    REPORT_KEYS,
    SUM_COLUMNS,
    compute_group_totals,
    select_order_measures,
    with_net_revenue,
)
from tallymill.sinks.batches import BatchLog
from tallymill.sinks.keyed_tables import KeyedTable, add_to_stored

_RETAINED_LINE_FIELDS = {
    "created_at": "string",
    "file_date": "date",
    "record_id": "bigint",
    "customer_id": "string",
    "channel": "string",
    "order_date": "date",
    "items_sold": "bigint",
    "gross_revenue_eur": "decimal(38,6)",
}
_RETAINED_LINE_TYPE = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _RETAINED_LINE_FIELDS.items())}>"
_SUMS_SCHEMA = (
    "items_sold bigint, gross_revenue_eur decimal(38,6), refunds_eur decimal(38,6)"
)


class LiveReport:
    """Incremental daily report stored in `folder`. Matches a full rebuild after every merge."""

    def __init__(self, spark: SparkSession, folder: str, keep: Keep = Keep.FIRST_LINE):
        self._keep = keep
        self._cities = BatchLog(
            spark,
            f"{folder}/customer_cities",
            "customer_id string, city string, listings bigint",
        )
        self._orders = KeyedTable(
            spark,
            f"{folder}/orders",
            f"order_id string, kept {_RETAINED_LINE_TYPE}, refunds_eur decimal(38,6)",
            ["order_id"],
        )
        self._customer_days = KeyedTable(
            spark,
            f"{folder}/customer_days",
            "customer_id string, date string, channel string, "
            f"sales bigint, orders_count bigint, {_SUMS_SCHEMA}",
            ["customer_id", "date", "channel"],
        )
        self._report = KeyedTable(
            spark,
            f"{folder}/daily_city_sales",
            "date string, city string, channel string, "
            f"orders_count bigint, unique_customers bigint, {_SUMS_SCHEMA}",
            REPORT_KEYS,
        )

    def fix_customers(self, customers: DataFrame) -> None:
        """Store the customer snapshot used for all batches. Later calls have no effect.

        A sale must be retracted from the same city it was added to, so using a different snapshot
        requires a new `folder`.
        """
        self._cities.append(get_customer_cities(customers), 0)

    def is_started(self) -> bool:
        """Return whether the report has been initialized by `fix_customers`."""
        return self._cities.has(0)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been applied to the report."""
        return self._report.has(batch_id)

    def merge(self, batch_id: int, records: DataFrame, refunds: DataFrame) -> None:
        """Merge a batch of order records and refunds into the report.

        Refunds have no ID to distinguish a redelivery from a separate, identical refund, so
        idempotency relies on a monotonically increasing `batch_id`.
        """
        if not self.is_started():
            raise ValueError("Call fix_customers before the first merge.")
        self._merge_orders(batch_id, records, refunds)
        first_pending_id = self._report.next_batch()
        for committed_id in self._orders.batches():
            if committed_id >= first_pending_id:
                self._carry_to_report(committed_id)

    def read(self) -> DataFrame:
        """Read the current report."""
        return decimals_to_doubles(with_net_revenue(self._report.read()))

    def restatement(self, batch_id: int) -> DataFrame:
        """Return a batch's net revenue changes by group: `inserted`, `deleted` or `updated`."""
        before = col("net_before_eur")
        after = col("net_after_eur")
        change_type = (
            when(before.isNull(), "inserted")
            .when(after.isNull(), "deleted")
            .otherwise("updated")
        )
        net_revenue = col("net_revenue_eur")
        return (
            with_net_revenue(self._report.changes(batch_id))
            .groupBy(*REPORT_KEYS)
            .agg(
                F.sum(when(col("sign") < 0, net_revenue)).alias("net_before_eur"),
                F.sum(when(col("sign") > 0, net_revenue)).alias("net_after_eur"),
            )
            .filter(~before.eqNullSafe(after))
            .select(*REPORT_KEYS, change_type.alias("change"), before, after)
            .transform(decimals_to_doubles)
        )

    def _merge_orders(
        self, batch_id: int, records: DataFrame, refunds: DataFrame
    ) -> None:
        retained_line = (
            struct(*_RETAINED_LINE_FIELDS).cast(_RETAINED_LINE_TYPE).alias("kept")
        )
        updates = (
            compute_order_totals(records, self._keep)
            .select("order_id", retained_line)
            .join(
                compute_refund_totals(refunds.filter("order_id IS NOT NULL")),
                "order_id",
                "full",
            )
            .withColumn("refunds_eur", zero_if_null("refunds_eur"))
        )
        self._orders.combine(
            updates,
            batch_id,
            {"kept": _pick_earlier_line, "refunds_eur": add_to_stored},
        )

    def _carry_to_report(self, batch_id: int) -> None:
        order_changes = self._orders.changes(batch_id).select(
            "order_id", "kept.*", "refunds_eur", "sign"
        )
        sales_deltas = _to_signed_deltas(
            select_order_measures(order_changes), count="sales"
        )
        self._customer_days.add(sales_deltas, batch_id, while_counted="sales")

        daily_deltas = _to_signed_deltas(
            self._customer_days.changes(batch_id), count="unique_customers"
        )
        report_deltas = compute_group_totals(
            daily_deltas.join(self._cities.read([0]), "customer_id"), REPORT_KEYS
        )
        self._report.add(report_deltas, batch_id, while_counted="unique_customers")


def _pick_earlier_line(stored: Column, new: Column) -> Column:
    """Return the earlier of two retained lines, either of which may be null."""
    stored_key, new_key = (
        build_sort_key([line[name] for name in RECORD_SORT_COLUMNS])
        for line in (stored, new)
    )
    return when(new_key < stored_key, new).otherwise(stored)


def _to_signed_deltas(changes: DataFrame, count: str) -> DataFrame:
    """Convert change rows to deltas: multiply each measure by `sign` and copy `sign` to `count`."""
    sign = col("sign")
    return changes.withColumns(
        {
            count: sign,
            **{name: col(name) * sign for name in ("orders_count", *SUM_COLUMNS)},
        }
    )
