"""Model plans that train on the earlier part of a period and hold out the rest for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.models.forecast import forecast_city_orders
from tallymill.models.recommend import recommend
from tallymill.models.refund_risk import score_recent_orders
from tallymill.models.segments import segment_buyers
from tallymill.sales.inputs import SalesInputs
from tallymill.sales.report import build_daily_report
from tallymill.sources.tables import read_table
from tallymill.storage import new_work_folder


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = date(2025, 3, 22),
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a refund risk model, then score the held-out orders."""
    inputs = SalesInputs.from_tables(spark, data_dir)
    model_path = output_dir or new_work_folder(spark, "refund-risk")
    return score_recent_orders(
        inputs.records, inputs.refunds, first_scored_day, model_path
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment customers by purchasing behavior."""
    return segment_buyers(read_table(spark, data_dir, "order_records"), segments)


def city_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 25),
    days: int = 7,
) -> DataFrame:
    """Forecast daily orders per city from the preceding weeks, alongside the actual counts."""
    report = build_daily_report(*SalesInputs.from_tables(spark, data_dir))
    return forecast_city_orders(report, first_day, days)


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    filed_before: date = date(2025, 3, 25),
    k: int = 5,
) -> DataFrame:
    """Recommend new SKUs to each customer from records with `file_date` before `filed_before`."""
    records = read_table(spark, data_dir, "order_records")
    return recommend(records.filter(col("file_date") < filed_before), k)
