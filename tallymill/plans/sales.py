"""Plans that build the sales job's tables and exports from loaded tables."""

import logging
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.errors import SettingsError
from tallymill.functions.coercion import parse_date
from tallymill.operators.compare import summarize_comparison
from tallymill.operators.reshape import cast_columns, decimals_to_doubles, repeat_rows
from tallymill.sales.inputs import SalesInputs
from tallymill.sales.job import run_on_uploads, store_sales
from tallymill.sales.legacy import build_legacy_report, compare_reports
from tallymill.sales.lines import (
    build_paid_line_table,
    get_rejected_lines,
    require_item_fields,
)
from tallymill.sales.live_report import LiveReport
from tallymill.sales.live_tables import LiveCustomers
from tallymill.sales.orders import Keep, join_active_customers, compute_order_totals
from tallymill.sales.outputs import SalesOutputs
from tallymill.sales.report import build_daily_report, build_report_from_city_orders
from tallymill.sales.settings import SalesSettings
from tallymill.session import run_together
from tallymill.sinks.tables import save_parquet
from tallymill.sources.csv_files import filter_uploads_by_prefix
from tallymill.sources.tables import read_table
from tallymill.storage import (
    is_local,
    materialize,
    new_work_folder,
    qualify_path,
    release_materialized,
)

DATABASE_SETTING = "spark.tallymill.database.url"

log = logging.getLogger(__name__)


def daily_city_sales(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish order, customer, item and revenue totals by day, city and channel.

    Throughout this module, `**settings` accepts the fields of `SalesSettings`.
    """
    outputs = _build_outputs(spark, settings)
    outputs.write_report(_report(spark, data_dir, outputs.settings))
    return outputs.read_report()


def daily_city_sales_whole_orders(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Publish the daily report using every valid line of each order, not just the first."""
    return daily_city_sales(spark, data_dir, keep=Keep.WHOLE_ORDER, **settings)


def orders_clean(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the paid, deduplicated orders of active customers, quarantining undated orders."""
    outputs = _build_outputs(spark, settings)
    records, customers, _ = SalesInputs.from_tables(spark, data_dir)
    require_item_fields(records)
    orders = compute_order_totals(
        records, outputs.settings.keep, outputs.settings.time_formats
    )
    matched = materialize(join_active_customers(orders, customers, profile=records))
    outputs.check_times(matched)
    run_together(
        spark,
        lambda: outputs.write_orders_clean(matched),
        lambda: outputs.write_undated(matched),
    )
    release_materialized(matched)
    return outputs.read_orders_clean()


def order_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten paid orders into one typed row per line item."""
    records = read_table(spark, data_dir, "order_records")
    require_item_fields(records)
    return decimals_to_doubles(build_paid_line_table(records))


def rejects_items_export(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Export the lines with a negative price, and return them with their unrounded prices."""
    rejects = materialize(
        get_rejected_lines(read_table(spark, data_dir, "order_records"))
    )
    _build_outputs(spark, settings).write_rejects(rejects)
    return decimals_to_doubles(rejects)


def daily_summary_export(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Export the daily report as full-period and per-date CSVs, and return the lines written."""
    outputs = _build_outputs(spark, settings)
    outputs.write_summaries(materialize(_report(spark, data_dir, outputs.settings)))
    return outputs.read_summary_lines()


def sales_job_from_uploads(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Run the full sales job on the branches' raw JSON files, skipping malformed files."""
    return run_on_uploads(
        read_table(spark, data_dir, "order_files"),
        read_table(spark, data_dir, "customer_records"),
        read_table(spark, data_dir, "refund_records"),
        _build_outputs(spark, settings).settings,
    )


def sales_database_publish(
    spark: SparkSession, data_dir: str, url: str | None = None, times: int = 1
) -> DataFrame:
    """Publish the cleaned orders and daily report to a SQL database, and read the orders back.

    `times` sets the number of writes, each overwriting the previous one. The JDBC `url` may also
    come from the session config `spark.tallymill.database.url`.
    """
    url = (
        url
        or spark.conf.get(DATABASE_SETTING, None)
        or _new_embedded_database_url(spark)
    )
    outputs = _build_outputs(spark, {"table_target": url})
    sales = store_sales(SalesInputs.from_tables(spark, data_dir), outputs.settings)
    report = materialize(build_report_from_city_orders(sales))
    for _ in range(times):
        outputs.write_orders_clean(repeat_rows(sales, "listings"))
        outputs.write_report(report)
    release_materialized(sales, report)
    return outputs.read_orders_clean()


def report_equivalence_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the new and legacy reports, their mismatches and a comparison summary."""
    base_dir = output_dir or new_work_folder(spark, "equivalence")
    inputs = SalesInputs.from_tables(spark, data_dir)
    # The legacy rules keep fractional quantities, so both reports store `items_sold` as a double.
    report = cast_columns(
        decimals_to_doubles(build_daily_report(*inputs)), {"items_sold": "double"}
    )
    new_report, legacy_report = run_together(
        spark,
        lambda: save_parquet(report, f"{base_dir}/new_rules"),
        lambda: save_parquet(build_legacy_report(*inputs), f"{base_dir}/old_rules"),
    )
    mismatches = save_parquet(
        compare_reports(new_report, legacy_report), f"{base_dir}/disagreements"
    )
    summary = summarize_comparison(new_report, legacy_report, mismatches)
    summary.save(spark, f"{base_dir}/verdict")
    log.info("New rules against old rules: %s", summary)
    return mismatches


def late_data_restatement(
    spark: SparkSession,
    data_dir: str,
    published_on: date = date(2025, 3, 21),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report as of `published_on`, merge late-arriving data and return the changes.

    `output_dir` must not already contain a report. Use `LiveReport.merge` to add further batches.
    """
    records, customers, refunds = SalesInputs.from_tables(spark, data_dir)
    report = LiveReport(spark, output_dir or new_work_folder(spark, "restatement"))
    if report.is_started():
        raise SettingsError(
            f"{output_dir} already holds a report; choose a new output_dir."
        )
    report.fix_customers(customers)
    filed_by_cutoff = col("file_date") <= published_on
    refunded_by_cutoff = (parse_date("created_at") <= published_on).eqNullSafe(True)
    report.merge(0, records.filter(filed_by_cutoff), refunds.filter(refunded_by_cutoff))
    report.merge(
        1, records.filter(~filed_by_cutoff), refunds.filter(~refunded_by_cutoff)
    )
    return report.restatement(1)


def customer_delivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the customer table and upsert the uploaded customer files into it."""
    customers = LiveCustomers(spark, output_dir or new_work_folder(spark, "customers"))
    customers.load(read_table(spark, data_dir, "customer_records"))
    customers.merge(
        filter_uploads_by_prefix(read_table(spark, data_dir, "csv_files"), "customers_")
    )
    return customers.read()


def _report(spark: SparkSession, data_dir: str, settings: SalesSettings) -> DataFrame:
    inputs = SalesInputs.from_tables(spark, data_dir)
    return build_daily_report(*inputs, settings.keep, settings.time_formats)


def _build_outputs(spark: SparkSession, settings: dict) -> SalesOutputs:
    output_dir = settings.get("output_dir") or new_work_folder(spark, "sales")
    return SalesOutputs(
        spark, SalesSettings.load(**{**settings, "output_dir": output_dir})
    )


def _new_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database.

    Only one process can open it, so it is intended for local testing.
    """
    database_uri = urlparse(qualify_path(spark, new_work_folder(spark, "database")))
    if not is_local(spark) or database_uri.scheme != "file":
        raise SettingsError(f"Pass a JDBC url, or set {DATABASE_SETTING}.")
    return f"jdbc:derby:{database_uri.path};create=true"
