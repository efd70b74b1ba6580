"""Explode order records into line items, with payment filtering, price checks and type coercion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, get, size, when

from tallymill import schemas
from tallymill.functions.coercion import (
    coerce_amount,
    coerce_quantity,
    is_negative,
    is_paid,
    parse_date,
)
from tallymill.operators.reshape import (
    explode_parallel_arrays,
    require_columns,
    split_struct_array,
)

ITEM_PREFIX = "item_"
REQUIRED_ITEM_COLUMNS = ("item_qty", "item_unit_price")


def filter_paid_records(records: DataFrame) -> DataFrame:
    """Keep the records whose payment status is `paid` (case-insensitive)."""
    return records.filter(is_paid("payment_status"))


def split_item_arrays(records: DataFrame) -> DataFrame:
    """Replace `items` with one array column per struct field: `item_sku`, `item_qty` and so on."""
    return split_struct_array(records, "items", ITEM_PREFIX)


def explode_item_arrays(
    item_arrays: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Explode the output of `split_item_arrays` into one row per price, numbered by `line_no`."""
    columns = get_item_columns(item_arrays)
    return explode_parallel_arrays(
        item_arrays,
        columns,
        lead="item_unit_price",
        position="line_no",
        keep_empty=keep_empty,
    )


def explode_items(records: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return one row per item, with its `line_no` and its fields as `item_*` string columns."""
    return explode_item_arrays(split_item_arrays(records), keep_empty=keep_empty)


def get_item_columns(lines: DataFrame) -> list[str]:
    """Return the names of the columns extracted from `items`."""
    return [name for name in lines.columns if name.startswith(ITEM_PREFIX)]


def require_item_fields(records: DataFrame) -> None:
    """Raise `MissingFieldError` if lines exist but all lack a quantity or all lack a price.

    A renamed field would otherwise be coerced to 0 in every row, producing a zero-revenue report.
    """
    item_arrays = split_item_arrays(records)
    in_schema = set(REQUIRED_ITEM_COLUMNS) <= set(item_arrays.columns)
    require_columns(
        explode_item_arrays(item_arrays) if in_schema else item_arrays,
        REQUIRED_ITEM_COLUMNS,
    )


def is_rejected() -> Column:
    """Return whether a line has a negative price. Zero and unparseable prices are not rejected."""
    return is_negative("item_unit_price")


def get_valid_lines(records: DataFrame) -> DataFrame:
    """Return the non-rejected lines of paid records, with numeric fields still as strings."""
    return explode_items(filter_paid_records(records)).filter(~is_rejected())


def leading_prices() -> Column:
    """Return a prefix of a record's price array long enough to find its first valid line.

    A first price without a minus sign is valid, so nearly every record needs only one element.
    """
    prices = col("item_unit_price")
    return F.slice(
        prices, 1, when(get(prices, 0).contains("-"), size(prices)).otherwise(1)
    )


def has_valid_line() -> Column:
    """Return whether a record's price array contains at least one non-rejected price."""
    return exists("item_unit_price", lambda price: ~is_negative(price))


def line_value(quantity: Column, price: Column) -> Column:
    """Multiply an integer quantity by a price without losing precision."""
    return quantity.cast("decimal(12,0)") * price


def with_line_gross(lines: DataFrame) -> DataFrame:
    """Coerce quantity and price to numbers (0 if unparseable) and add their product, `line_gross`.

    This is the expensive per-line step, so callers should filter rows first.
    """
    return lines.withColumns(
        {
            "item_qty": coerce_quantity("item_qty"),
            "item_unit_price": coerce_amount("item_unit_price"),
        }
    ).withColumn("line_gross", line_value(col("item_qty"), col("item_unit_price")))


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return paid lines with a negative price, without deduplicating or filtering by customer."""
    lines = with_line_gross(
        explode_items(filter_paid_records(records)).filter(is_rejected())
    )
    return lines.select(*schemas.ORDER_HEADER, *get_item_columns(lines))


def build_paid_line_table(records: DataFrame) -> DataFrame:
    """Flatten paid records to one typed, dated row per line, including duplicates and rejects."""
    lines = with_line_gross(explode_items(filter_paid_records(records)))
    return lines.select(
        "record_id",
        "line_no",
        "order_id",
        "customer_id",
        "channel",
        parse_date("created_at").alias("order_date"),
        *get_item_columns(lines),
        "line_gross",
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten all records to typed lines. A record with no items gets one row with `line_no` 0."""
    lines = with_line_gross(explode_items(records, keep_empty=True)).drop("line_gross")
    is_line = col("line_no") > 0
    return lines.withColumns(
        {name: when(is_line, col(name)) for name in REQUIRED_ITEM_COLUMNS}
    )
