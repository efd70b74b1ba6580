"""Create DataFrames from small in-memory collections of records."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession,
    records: Iterable[Any],
    columns: StructType | str | Sequence[str] | None = None,
) -> DataFrame:
    """Build a typed DataFrame from mappings, tuples or scalars.

    `columns` is a schema, or a list of column names if types should be inferred. By default,
    mappings use their keys as column names and scalars go into a `value` column.

    Rows are embedded directly in the query plan via Arrow, so Spark knows their size when
    planning joins and needs no Python worker to read them.
    """
    records = list(records)
    if isinstance(columns, str):
        columns = StructType.fromDDL(columns)
    schema = columns if isinstance(columns, StructType) else None
    column_names = (
        schema.fieldNames() if schema else list(columns or _infer_column_names(records))
    )
    rows = [_as_mapping(record, column_names) for record in records]
    column_values = {name: [row.get(name) for row in rows] for name in column_names}
    return spark.createDataFrame(
        pa.table(column_values, schema and to_arrow_schema(schema)), schema
    )


def _infer_column_names(records: list[Any]) -> Iterable[str]:
    if any(isinstance(record, tuple | list) for record in records):
        raise ValueError("Records given as tuples need column names.")
    mappings = [record for record in records if isinstance(record, Mapping)]
    return dict.fromkeys(name for record in mappings for name in record) or ["value"]


def _as_mapping(record: Any, column_names: Sequence[str]) -> Mapping[str, Any]:
    if isinstance(record, Mapping):
        return record
    values = record if isinstance(record, tuple | list) else (record,)
    return dict(zip(column_names, values, strict=True))
