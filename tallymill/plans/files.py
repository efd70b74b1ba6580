"""Ingestion, validation and archiving of uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill import schemas
from tallymill.audits.files import detect_type_drift, validate_order_files
from tallymill.audits.json_schema import infer_order_schema
from tallymill.functions.coercion import coerce_amount, parse_date, parse_flag
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.customer_history import build_customer_history
from tallymill.sales.lines import flatten_records, get_item_columns
from tallymill.sinks.tables import CatalogTables
from tallymill.sources.csv_files import filter_uploads_by_prefix, parse_csv_uploads
from tallymill.sources.order_files import load_order_records
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import require_uploads
from tallymill.storage import new_work_folder


def order_json_load(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the uploaded JSON order files as one flat, typed table.

    The names of malformed files are written to `<output_dir>/broken_files`. With `strict`,
    malformed files fail the load instead.
    """
    base_dir = output_dir or new_work_folder(spark, "load")
    uploads_df = read_table(spark, data_dir, "order_files")
    require_uploads(uploads_df, "order")
    records_df = load_order_records(
        uploads_df, broken_dir=None if strict else f"{base_dir}/broken_files"
    )
    lines_df = decimals_to_doubles(flatten_records(records_df))
    lineage_columns = ("file_name", "record_no", "line_no")
    return lines_df.select(
        *lineage_columns, *schemas.ORDER_HEADER, *get_item_columns(lines_df)
    )


def order_file_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each uploaded order file is well formed and has quantities and prices."""
    uploads_df = read_table(spark, data_dir, "order_files")
    return validate_order_files(uploads_df, strict=strict)


def order_json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of the uploaded order files."""
    return infer_order_schema(read_table(spark, data_dir, "order_files"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's city and active flag from the uploaded files."""
    uploads_df = filter_uploads_by_prefix(
        read_table(spark, data_dir, "csv_files"), "customers_"
    )
    return build_customer_history(uploads_df)


def customer_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded customer CSVs using each file's header, parsing flags as booleans."""
    uploads_df = filter_uploads_by_prefix(
        read_table(spark, data_dir, "csv_files"), "customers_"
    )
    require_uploads(uploads_df, "customer")
    customers_df = parse_csv_uploads(uploads_df, schemas.CUSTOMER.names).drop(
        "complete"
    )
    return customers_df.withColumn("is_active", parse_flag("is_active"))


def refund_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded refund CSVs using each file's header, parsing amounts and dates.

    `complete` is false for rows from a file with a missing column. An amount of 0 in those rows
    may be a default rather than a real value.
    """
    uploads_df = filter_uploads_by_prefix(
        read_table(spark, data_dir, "csv_files"), "refunds_"
    )
    require_uploads(uploads_df, "refund")
    return parse_csv_uploads(uploads_df, schemas.REFUND.names).select(
        "file_name",
        "row_no",
        "order_id",
        coerce_amount("amount").cast("double").alias("amount_eur"),
        parse_date("created_at").alias("refund_date"),
        "complete",
    )


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag CSV columns whose inferred type differs from their most common type across uploads."""
    return detect_type_drift(read_table(spark, data_dir, "csv_files"))


def order_archive_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw orders to the `order_archive` table, partitioned by file date, and read it back."""
    records_df = read_table(spark, data_dir, "order_records")
    tables = CatalogTables(spark, output_dir or new_work_folder(spark, "archive"))
    tables.replace("order_archive", records_df, partition_by=["file_date"])
    return tables.read("order_archive").select(records_df.columns)
