"""Explicit schemas for the raw inputs.

Fields that may be malformed are read as strings and coerced afterwards. This avoids a schema
inference pass and prevents a single bad value from changing a column's type.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


ITEM = StructType(_string_fields("sku", "qty", "unit_price"))

ORDER_HEADER = ("order_id", "customer_id", "channel", "created_at", "payment_status")

# A raw order record, as it appears in an order file.
ORDER = StructType(
    [*_string_fields(*ORDER_HEADER), StructField("items", ArrayType(ITEM))]
)

# A loaded order record: `record_id` is unique and increases with the position in the file.
ORDER_RECORD = StructType(
    [
        StructField("record_id", LongType()),
        StructField("file_date", DateType()),
        *ORDER.fields,
    ]
)

CUSTOMER = StructType(_string_fields("customer_id", "city", "is_active"))

REFUND = StructType(_string_fields("order_id", "amount", "created_at"))

# One whole, unparsed file.
UPLOAD = StructType(_string_fields("file_name", "body"))

TEXT_LINE = StructType([StructField("line_id", LongType()), *_string_fields("value")])
