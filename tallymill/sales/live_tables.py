"""Persisted order and customer tables, updated incrementally by upserts.

Each stored row tracks its source position and is replaced only by a row with higher precedence,
so duplicate and out-of-order input is safe. Each merge is a single atomic write: if it fails,
the table is unchanged and the merge can be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from tallymill import schemas
from tallymill.functions.coercion import parse_flag
from tallymill.operators.dedup import build_sort_key
from tallymill.operators.joins import skew_join
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.sets import union_with_source_label
from tallymill.sales.customers import get_active_customers
from tallymill.sales.orders import (
    RECORD_SORT_COLUMNS,
    Keep,
    build_clean_orders,
    compute_order_totals,
)
from tallymill.sinks.batches import BatchLog
from tallymill.sinks.keyed_tables import KeyedTable
from tallymill.sources.csv_files import has_columns, parse_csv_uploads, read_headers
from tallymill.storage import materialized


class LiveOrders:
    """The cleaned order table, updated incrementally with each batch.

    Orders that produce no sale are still stored and are filtered out on read. They are needed
    to deduplicate later records of the same order.
    """

    def __init__(self, spark: SparkSession, path: str, keep: Keep = Keep.FIRST_LINE):
        self._keep = keep
        self.table = KeyedTable(
            spark,
            path,
            "order_id string, customer_id string, city string, channel string, order_date date, "
            "items_sold bigint, gross_revenue_eur double, created_at string, file_date date, "
            "record_id bigint, has_customer boolean",
            ["order_id"],
        )

    def merge(self, records: DataFrame, customers: DataFrame) -> None:
        """Upsert orders, keeping the earliest record of each. An update may remove a sale."""
        active_customers = get_active_customers(customers).withColumn(
            "has_customer", lit(True)
        )
        with materialized(compute_order_totals(records, self._keep)) as incoming:
            stored = self.table.lookup(incoming).select(
                col("order_id").alias("stored_id"),
                build_sort_key(RECORD_SORT_COLUMNS).alias("stored_place"),
            )
            is_duplicate = col("order_id").eqNullSafe(col("stored_id")) & (
                col("stored_place") <= build_sort_key(RECORD_SORT_COLUMNS)
            )
            upserts = incoming.join(stored, is_duplicate, "left_anti")
            enriched = skew_join(
                upserts, active_customers, "customer_id", "left", profile=records
            )
            self.table.merge(enriched, self.table.next_batch())

    def read(self) -> DataFrame:
        """Read the sales, including the `file_date` of each source record."""
        return build_clean_orders(self.table.read().filter("has_customer"), "file_date")


class LiveCustomers:
    """The customer table, updated incrementally from uploaded CSV files.

    `action` records how a row was written: `kept` from the initial load, `inserted` or `updated`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/customers",
            "customer_id string, city string, is_active boolean, action string, "
            "file_name string, row_no int",
            ["customer_id"],
        )
        self._set_aside = BatchLog(
            spark, f"{folder}/set_aside", "reason string, file_name string, row_no int"
        )

    def load(self, customers: DataFrame) -> None:
        """Run the initial load of a new table, keeping duplicates and null ids."""
        metadata_columns = {
            "action": lit("kept"),
            "file_name": lit(None),
            "row_no": lit(None),
        }
        self.table.merge(
            customers.withColumns(
                {"is_active": parse_flag("is_active"), **metadata_columns}
            ),
            0,
        )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert the latest row per id, by file name and row number, replacing all its stored rows.

        Files with a missing column and rows with a missing id are quarantined.
        """
        batch = self.table.next_batch()
        columns = schemas.CUSTOMER.names
        rows = parse_csv_uploads(uploads, columns).filter("complete")
        invalid_files = read_headers(uploads).filter(~has_columns(columns))
        rejects_by_reason = {
            "missing_column": invalid_files.select("file_name"),
            "missing_id": rows.filter("customer_id IS NULL").select(
                "file_name", "row_no"
            ),
        }
        self._set_aside.append(
            union_with_source_label(rejects_by_reason, "reason"), batch
        )

        latest_first = [desc("file_name"), desc("row_no")]
        latest = top_k_per_group(
            rows.filter("customer_id IS NOT NULL"), ["customer_id"], latest_first, 1
        )
        source_position = struct("file_name", "row_no")
        is_new = isnull("held")
        with materialized(latest) as incoming:
            stored = self.table.lookup(incoming).groupBy("customer_id")
            upserts = (
                incoming.join(
                    stored.agg(F.max(source_position).alias("held")),
                    "customer_id",
                    "left",
                )
                .filter(is_new | (source_position > col("held")))
                .withColumn("action", when(is_new, "inserted").otherwise("updated"))
                .withColumn("is_active", parse_flag("is_active"))
            )
            self.table.merge(upserts, batch)

    def read(self) -> DataFrame:
        """Read the customers."""
        return self.table.read().drop("file_name", "row_no")

    def read_set_aside(self) -> DataFrame:
        """Read quarantined rows and files with their `reason`; `row_no` is null for files."""
        return self._set_aside.read().distinct()
