"""Reports on counter sales with typed columns `id`, `city`, `product`, `quantity`, `unit_price`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.operators.ranking import with_row_number


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add `revenue` as `quantity * unit_price`, or null if either is null."""
    return sales.withColumn("revenue", col("quantity") * col("unit_price"))


def revenue_by_city(sales: DataFrame) -> DataFrame:
    """Return total revenue per city in descending order. City names are not normalized."""
    totals = (
        with_revenue(sales).groupBy("city").agg(F.sum("revenue").alias("total_revenue"))
    )
    return totals.orderBy(desc_nulls_last("total_revenue"), "city")


def filter_large_sales(sales: DataFrame, threshold: int) -> DataFrame:
    """Return sales with a quantity greater than `threshold`, along with their revenue."""
    large_sales = with_revenue(sales.filter(col("quantity") > threshold))
    return large_sales.select("id", "city", "product", "quantity", "revenue")


def compute_control_totals(sales: DataFrame) -> DataFrame:
    """Compute a single row of control totals for reconciling two copies of the table."""
    return with_revenue(sales).agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.sum("revenue").alias("total_revenue"),
    )


def sort_sales(
    sales: DataFrame, key: ColumnOrName = "revenue", *, descending: bool = True
) -> DataFrame:
    """Sort sales by `key` (nulls last, ties broken by `id`) and add the row number as `place`."""
    sort_order = desc_nulls_last if descending else asc_nulls_last
    keyed = with_revenue(sales).withColumn("sort_key", as_column(key))
    if dict(keyed.dtypes)["sort_key"] in ("float", "double"):
        # Adding zero normalizes -0.0 to 0.0 so that they sort as equal.
        keyed = keyed.withColumn("sort_key", col("sort_key") + 0.0)
    output_cols = ("city", "product", "revenue")
    ranked = with_row_number(
        keyed.select("id", *output_cols, "sort_key"), [sort_order("sort_key"), "id"]
    )
    return ranked.select("id", "place", *output_cols)
