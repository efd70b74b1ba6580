"""Data quality audits for invalid values that type coercion would hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lower,
    sort_array,
    when,
)

from tallymill import schemas
from tallymill.functions.coercion import (
    PAID_SYNONYMS,
    coerce_quantity,
    is_paid,
    normalize_status,
    parse_date,
    parse_number,
)
from tallymill.functions.columns import zero_if_null, sum_columns
from tallymill.functions.text import composed, is_blank, trimmed
from tallymill.operators.grouping import positive_median
from tallymill.operators.joins import lookup_join
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.operators.sets import union_by_name, union_with_source_label
from tallymill.sales.lines import explode_items, line_value, filter_paid_records
from tallymill.sources.records import from_records
from tallymill.storage import materialize

NUMBER_COLUMNS = ("qty", "unit_price", "amount")
TIME_COLUMNS = ("created_at",)


def profile_data_quality(
    records: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Count the null, blank, distinct and unparseable values in every raw column.

    One aggregation computes value counts for all columns, so each distinct value is parsed once.
    """
    sources = {
        "orders": records.select(*schemas.ORDER_HEADER),
        "lines": records.select(inline("items")),
        "customers": customers,
        "refunds": refunds,
    }
    unpivoted = union_with_source_label(
        {
            name: df.unpivot([], df.columns, "column_name", "value")
            for name, df in sources.items()
        }
    )
    zero_counts = from_records(
        records.sparkSession,
        [(name, column, 0) for name, df in sources.items() for column in df.columns],
        ["source", "column_name", "count"],
    )
    value_counts = union_by_name(
        unpivoted.groupBy("source", "column_name", "value").count(), zero_counts
    )

    def count_rows_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    is_number = col("column_name").isin(*NUMBER_COLUMNS)
    is_time = col("column_name").isin(*TIME_COLUMNS)
    is_unparseable = isnotnull("value") & (
        (is_number & parse_number("value").isNull())
        | (is_time & parse_date("value").isNull())
    )
    return value_counts.groupBy("source", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(isnull("value")).alias("null_count"),
        count_rows_where(is_blank("value")).alias("blank_count"),
        count("value").alias("distinct_count"),
        when(is_number | is_time, count_rows_where(is_unparseable)).alias(
            "unreadable_count"
        ),
    )


def find_price_anomalies(records: DataFrame, factor: int = 10) -> DataFrame:
    """Return paid line items whose price is `unreadable` or an `outlier`.

    An outlier differs from the SKU's median positive price by a ratio of at least `factor`, in
    either direction. `correction_eur` is the change in line value if the median price were used.
    """
    lines = materialize(
        explode_items(filter_paid_records(records))
        .filter("item_sku IS NOT NULL")
        .select(
            "record_id",
            "line_no",
            col("item_sku").alias("sku"),
            "item_qty",
            parse_number("item_unit_price").alias("price"),
        )
    )
    price = col("price")
    median_price = col("usual_price")
    is_outlier = (price > 0) & (
        (price >= median_price * factor) | (price * factor <= median_price)
    )
    return (
        lookup_join(lines, positive_median(lines, "sku", "price", "usual_price"), "sku")
        .filter(price.isNull() | is_outlier)
        .select(
            "record_id",
            "line_no",
            "sku",
            when(price.isNull(), "unreadable").otherwise("outlier").alias("reason"),
            zero_if_null(price).alias("price"),
            median_price,
            line_value(
                coerce_quantity("item_qty"), median_price - zero_if_null(price)
            ).alias("correction_eur"),
        )
        .transform(decimals_to_doubles)
    )


def normalize_payment_status(
    records: DataFrame, synonyms: Sequence[str] = PAID_SYNONYMS
) -> DataFrame:
    """Normalize each record's `status`; `recovered` flags paid records that `is_paid` misses."""
    return records.select(
        "record_id",
        "payment_status",
        normalize_status("payment_status", synonyms).alias("status"),
    ).withColumn("recovered", (col("status") == "paid") & ~is_paid("payment_status"))


def find_city_spelling_variants(customers: DataFrame) -> DataFrame:
    """Group city `spellings` that differ only in case, surrounding whitespace or Unicode form.

    The report groups by the raw city value, so it treats each spelling as a separate city.
    """
    city_key = composed(when(~is_blank("city"), lower(trimmed("city"))))
    return (
        customers.groupBy("city")
        .agg(count("*").alias("row_count"))
        .withColumn("city_key", city_key)
        .groupBy("city_key")
        .agg(
            sort_array(collect_list("city")).alias("spellings"),
            *sum_columns("row_count")
        )
    )
