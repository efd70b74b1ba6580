"""Read Parquet tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallymill import schemas
from tallymill.sources.text_files import require_input

DECLARED_SCHEMAS = {
    "order_records": schemas.ORDER_RECORD,
    "customer_records": schemas.CUSTOMER,
    "refund_records": schemas.REFUND,
    "order_files": schemas.UPLOAD,
    "csv_files": schemas.UPLOAD,
    "text_lines": schemas.TEXT_LINE,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder `<data_dir>/<table_name>.parquet`, using any declared schema."""
    path = f"{data_dir}/{table_name}.parquet"
    require_input(spark, path)
    schema = DECLARED_SCHEMAS.get(table_name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
