"""DataFrame and column helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, lit, transform

from tallymill.session import changed_settings
from tallymill.storage import materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    Each batch has several off-heap copies, and Spark's default is 64 MB. The setting is not
    restored, because the returned DataFrames are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return documents.select(
        col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files.

    A job with several corpus-sized steps then only needs enough disk for the largest step.
    """
    with changed_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and reuse the result in `body`.

    Spark's subexpression elimination does not apply inside lambdas, so `value` would otherwise be
    recomputed for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def average_labels_by_id(labels: DataFrame) -> DataFrame:
    """Average `label` per `doc_id`, dropping rows where either is null."""
    return (
        labels.select(col("doc_id").cast("long"), col("label").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
