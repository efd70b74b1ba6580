"""Views of the customer table, in which IDs may be duplicated or missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnotnull

from tallymill.functions.coercion import parse_flag


def get_active_customers(customers: DataFrame) -> DataFrame:
    """Return `customer_id` and `city` for active rows with a non-null ID, keeping duplicates."""
    is_active_with_id = isnotnull("customer_id") & parse_flag("is_active")
    return customers.filter(is_active_with_id).select("customer_id", "city")


def get_customer_cities(customers: DataFrame) -> DataFrame:
    """Return one row per active customer and city, with the source row count as `listings`."""
    grouped = get_active_customers(customers).groupBy("customer_id", "city")
    return grouped.agg(count("*").alias("listings"))


def get_customer_status(customers: DataFrame) -> DataFrame:
    """Return one row per non-null `customer_id`, with its `active_rows` count."""
    return (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(count_if(parse_flag("is_active")).alias("active_rows"))
    )
