"""Parquet sinks written incrementally in numbered batches.

Each batch is written to a new directory and is committed once Spark adds the `_SUCCESS` marker.
Partial writes are therefore invisible to readers and can be retried, and a committed batch is
never rewritten. Assumes a single writer at a time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, floor, lit, unix_date
from pyspark.sql.types import StructType

from tallymill.sources.records import from_records
from tallymill.storage import SUCCESS_MARKER_OPTIONS, list_matching_paths


class BatchLog:
    """An append-only log containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self.schema = StructType.fromDDL(schema)

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        markers = list_matching_paths(self._spark, f"{self._path}/batch-*/_SUCCESS")
        return sorted(map(self._batch_above, markers))

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return bool(
            list_matching_paths(self._spark, f"{self.folder(batch_id)}/_SUCCESS")
        )

    def folder(self, batch_id: int) -> str:
        """Return the directory of a batch."""
        return f"{self._path}/batch-{batch_id:010d}"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the given batch, unless that batch is already committed."""
        if not self.has(batch_id):
            writer = self._writer(df).options(
                **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
            )
            writer.mode("overwrite").parquet(self.folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_folders(
            map(self.folder, self.batches() if batch_ids is None else batch_ids)
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read zero or more directories using this log's schema."""
        return _read_folders(self._spark, self.schema, list(folders))

    def _typed(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(self._typed()).write

    @staticmethod
    def _batch_above(path: str) -> int:
        return int(path.split("/")[-2].removeprefix("batch-"))


class WeeklyHistory:
    """The batch history of one stream, partitioned as `week=<n>/batch=<n>` using a date column.

    Reads prune to the requested weeks without listing the files of other weeks. A stream runs its
    batches sequentially, so all earlier ones are complete, and a replayed batch overwrites its own
    partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self._spark = spark
        self._path = path
        self._date_column = date_column
        self.schema = StructType.fromDDL(schema)

    @staticmethod
    def week_of(date: Column) -> Column:
        """Return the number of whole weeks since the Unix epoch."""
        return floor(unix_date(date) / 7)

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch."""
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        week = self.week_of(col(self._date_column)).alias("week")
        rebalanced = df.select(*typed_columns, week, lit(batch_id).alias("batch")).hint(
            "rebalance", "week"
        )
        writer = rebalanced.write.partitionBy("week", "batch").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self._path)

    def before(self, batch_id: int, weeks: Iterable[int]) -> DataFrame:
        """Read the rows written for the given weeks by batches before `batch_id`."""
        partition_names = {f"week={week}" for week in weeks}
        week_folders = list_matching_paths(self._spark, f"{self._path}/week=*")
        folders = [
            folder
            for folder in week_folders
            if folder.rpartition("/")[2] in partition_names
        ]
        schema = StructType(list(self.schema)).add("batch", "long")
        df = _read_folders(self._spark, schema, folders, basePath=self._path)
        return df.filter(col("batch") < batch_id).select(self.schema.names)


def _read_folders(
    spark: SparkSession, schema: StructType, folders: list[str], **options: str
) -> DataFrame:
    if not folders:
        return from_records(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(*folders)
