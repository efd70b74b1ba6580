"""A merge-on-read Parquet table whose upsert cost scales with the size of the change."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymill.functions.columns import zero_if_null, sum_columns
from tallymill.operators.dedup import keep_first
from tallymill.operators.joins import lookup_join
from tallymill.sinks.batches import BatchLog
from tallymill.storage import (
    list_matching_paths,
    materialized,
    write_folder_metadata,
    read_folder_metadata,
)

_HASH_SPACE_SIZE = 2**31


def add_to_stored(stored: Column, new: Column) -> Column:
    """Merge rule for `KeyedTable.combine` that maintains a running sum."""
    return zero_if_null(stored) + new


class KeyedTable:
    """A table that supports upserts and deletes by key; null is a valid key.

    Rows are bucketed and sorted by a hash of their key. A merge writes only the changed rows and
    reads only their buckets. Reads resolve each key to the latest batch that contains it. Once
    `compact_every` batches have changed a bucket, it is compacted into a snapshot to keep reads
    cheap. Files are never deleted; see `superseded_folders`.

    The number of `buckets` is fixed by the first merge and defaults to the cluster's core count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        buckets: int | None = None,
    ):
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.fieldNames()
        self._spark = spark
        self._path = path
        self._compact_every = compact_every
        self._wanted_buckets = buckets or spark.sparkContext.defaultParallelism
        log_schema = f"{schema}, sign int, batch bigint, key_hash bigint"
        self._changes = _BucketLog(spark, f"{path}/changes", log_schema)
        self._snapshots = _BucketLog(spark, f"{path}/snapshots", log_schema)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been merged."""
        return self._changes.has(batch_id)

    def batches(self) -> list[int]:
        """Return the merged batch ids in ascending order."""
        return self._changes.batches()

    def next_batch(self) -> int:
        """Return the id after the last merged batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the current rows. The base data, the largest part, is filtered but never sorted."""
        return self._read_buckets(range(self._bucket_count()))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in `keys_df`, scanning only their buckets."""
        bucket_bounds = (
            self._hashed(keys_df)
            .groupBy("key_bucket")
            .agg(F.min("key_hash"), F.max("key_hash"))
        )
        hash_ranges = bucket_bounds.collect() if self.next_batch() else []
        if not hash_ranges:
            return self._read_buckets([])
        buckets, min_hashes, max_hashes = zip(*hash_ranges)
        base_paths, change_paths = self._folders(buckets)
        in_hash_range = col("key_hash").between(min(min_hashes), max(max_hashes))
        candidates = self._changes.read_folders(base_paths + change_paths).filter(
            in_hash_range
        )
        matched = self._join_on_keys(candidates, keys_df, "left_semi")
        return (
            (self._latest(matched) if change_paths else matched)
            .filter("sign > 0")
            .select(self.columns)
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Read a batch's change log: `sign` is 1 for new rows and -1 for replaced rows."""
        return self._changes.read([batch_id]).select(*self.columns, "sign")

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, replacing all stored rows with matching keys.

        As with `combine`, replaying a merged batch is a no-op, and a new batch id must be greater
        than all previous ones.
        """
        if self._is_due(batch_id):
            self._log(df.withColumn("sign", lit(1)), batch_id)

    def combine(
        self,
        df: DataFrame,
        batch_id: int,
        rules: Mapping[str, Callable[[Column, Column], Column]],
        keep_while: str = "true",
    ) -> None:
        """Merge one row per key into the stored row, applying a `(stored, new)` rule per column.

        The stored value is null for a new key. A key is deleted once its row fails the SQL
        predicate `keep_while`. Replaced rows are also logged, so `changes` returns the full delta.
        """
        if not self._is_due(batch_id):
            return
        if not self.next_batch():
            self.merge(df.filter(keep_while), batch_id)
            return
        with materialized(df.select(self.columns)) as incoming:
            join_key = self._key_text()
            stored = self.lookup(incoming).select(
                join_key, struct(*self.columns).alias("stored")
            )
            combined = (
                incoming.select("*", join_key)
                .join(stored, "key_text", "left")
                .withColumns(
                    {n: rule(col("stored")[n], col(n)) for n, rule in rules.items()}
                )
            )
            insertion = when(
                expr(keep_while), struct(*self.columns, lit(1).alias("sign"))
            )
            retraction = col("stored").withField("sign", lit(-1))
            changes = combined.select(inline(array(insertion, retraction)))
            self._log(changes.filter("sign IS NOT NULL"), batch_id)

    def add(self, deltas: DataFrame, batch_id: int, *, while_counted: str) -> None:
        """Add `deltas` to the stored sums, deleting keys whose `while_counted` column reaches 0.

        Keys whose deltas net to zero are left unchanged.
        """
        measures = [name for name in self.columns if name not in self.keys]
        net_deltas = deltas.groupBy(self.keys).agg(*sum_columns(*measures))
        self.combine(
            net_deltas.filter(" OR ".join(f"{name} != 0" for name in measures)),
            batch_id,
            dict.fromkeys(measures, add_to_stored),
            keep_while=f"{while_counted} != 0",
        )

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by later snapshots, which a cleanup job can expire."""
        snapshots = self._snapshots.batches_by_bucket()
        return [
            log.bucket_folder(batch_id, bucket)
            for log in (self._changes, self._snapshots)
            for bucket, batch_ids in log.batches_by_bucket().items()
            for batch_id in batch_ids
            if batch_id < max(snapshots[bucket], default=0)
        ]

    def _is_due(self, batch_id: int) -> bool:
        merged_ids = self.batches()
        if batch_id in merged_ids:
            return False
        if merged_ids and batch_id < merged_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} comes too late: batch {merged_ids[-1]} has been merged."
            )
        return True

    def _log(self, changes: DataFrame, batch_id: int) -> None:
        write_folder_metadata(self._spark, self._path, "buckets", self._bucket_count())
        self._changes.append(
            self._hashed(changes).withColumn("batch", lit(batch_id)), batch_id
        )
        uncompacted = self._changes_since(self._snapshots.batches_by_bucket())
        if to_compact := [
            bucket
            for bucket in uncompacted
            if len(uncompacted[bucket]) >= self._compact_every
        ]:
            snapshot = self._read_buckets(to_compact).withColumns(
                {"sign": lit(1), "batch": lit(batch_id)}
            )
            self._snapshots.append(self._hashed(snapshot), batch_id)

    def _changes_since(
        self, snapshots: Mapping[int, list[int]]
    ) -> dict[int, list[int]]:
        return {
            bucket: [
                batch_id
                for batch_id in batch_ids
                if batch_id > max(snapshots[bucket], default=-1)
            ]
            for bucket, batch_ids in self._changes.batches_by_bucket().items()
        }

    def _folders(self, buckets: Collection[int]) -> tuple[list[str], list[str]]:
        """Return base paths (each bucket's last snapshot or first batch) and later change paths."""
        snapshots = self._snapshots.batches_by_bucket()
        uncompacted = self._changes_since(snapshots)
        base_paths = []
        change_paths = []
        for bucket in buckets:
            folders = [
                self._snapshots.bucket_folder(n, bucket) for n in snapshots[bucket][-1:]
            ]
            folders += [
                self._changes.bucket_folder(n, bucket)
                for n in uncompacted.get(bucket, [])
            ]
            base_paths += folders[:1]
            change_paths += folders[1:]
        return base_paths, change_paths

    def _read_buckets(self, buckets: Collection[int]) -> DataFrame:
        base_paths, change_paths = self._folders(buckets)
        df = self._changes.read_folders(base_paths)
        if change_paths:
            changes = self._changes.read_folders(change_paths)
            df = self._join_on_keys(df, changes, "left_anti").union(
                self._latest(changes)
            )
        return df.filter("sign > 0").select(self.columns)

    def _bucket_count(self) -> int:
        return int(
            read_folder_metadata(self._spark, self._path, "buckets")
            or self._wanted_buckets
        )

    def _typed_keys(self) -> list[Column]:
        return [col(key).cast(self._schema[key].dataType) for key in self.keys]

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn(
            "key_hash", pmod(xxhash64(*self._typed_keys()), _HASH_SPACE_SIZE)
        )
        bucket = expr(f"key_hash * {self._bucket_count()} DIV {_HASH_SPACE_SIZE}")
        return hashed.withColumn("key_bucket", bucket)

    def _key_text(self) -> Column:
        """Serialize the key as one non-null string, so null keys join like any other hot key."""
        key_strings = [key.cast("string") for key in self._typed_keys()]
        parts = [concat_ws(":", length(value), value) for value in key_strings]
        return concat_ws(",", *parts).alias("key_text")

    def _latest(self, changes: DataFrame) -> DataFrame:
        return keep_first(changes, self.keys, [-col("batch")], ties=True)

    def _join_on_keys(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        join_key = self._key_text()
        joined = lookup_join(
            left.select("*", join_key),
            right.select(join_key).distinct(),
            "key_text",
            how,
        )
        return joined.drop("key_text")


class _BucketLog(BatchLog):
    """A batch log with each batch partitioned by `key_bucket`."""

    def bucket_folder(self, batch_id: int, bucket: int) -> str:
        return f"{self.folder(batch_id)}/key_bucket={bucket}"

    def batches_by_bucket(self) -> defaultdict[int, list[int]]:
        """Map each bucket to the committed batches that contain it, in ascending order."""
        committed_ids = set(self.batches())
        by_bucket = defaultdict(list)
        for folder in sorted(
            list_matching_paths(self._spark, f"{self._path}/batch-*/key_bucket=*")
        ):
            if (batch_id := self._batch_above(folder)) in committed_ids:
                by_bucket[int(folder.rpartition("=")[2])].append(batch_id)
        return by_bucket

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small bucket into one file and splits a large one across tasks.
        rebalanced = df.select(*self._typed(), "key_bucket").hint(
            "rebalance", "key_bucket"
        )
        return rebalanced.sortWithinPartitions(
            "key_bucket", "key_hash"
        ).write.partitionBy("key_bucket")
