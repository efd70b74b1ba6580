"""The three raw inputs of the sales job, read from files or loaded tables."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tallymill import schemas
from tallymill.sales.settings import SalesSettings
from tallymill.sources.csv_files import read_csv
from tallymill.sources.order_files import load_order_files
from tallymill.sources.tables import read_table


class SalesInputs(NamedTuple):
    """Raw order, customer and refund records."""

    records: DataFrame
    customers: DataFrame
    refunds: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the inputs from the Parquet tables in `data_dir`."""
        table_names = ("order_records", "customer_records", "refund_records")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @classmethod
    def from_files(cls, spark: SparkSession, settings: SalesSettings) -> Self:
        """Read the customer and refund CSVs and the daily order files from the input directory.

        Days without a file are allowed. Raises an error if a CSV is missing, no order files exist
        or an order file is malformed. The JSON is parsed once here and reused by all outputs.
        """
        input_dir = settings.input_dir
        multiline = settings.multiline_input
        customers, refunds = (
            read_csv(spark, f"{input_dir}/{name}.csv", schema, multiline=multiline)
            for name, schema in (
                ("customers", schemas.CUSTOMER),
                ("refunds", schemas.REFUND),
            )
        )
        records = load_order_files(spark, f"{input_dir}/{settings.order_pattern}")
        return cls(records, customers, refunds)
