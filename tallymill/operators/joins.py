"""Equi-joins that use salting to distribute skewed keys across tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and never for a full outer join. These joins do not rely on it: rows with a hot key are spread
across salt buckets, and matching rows on the other side are replicated to each bucket. The choice
of hot keys affects only partitioning. The result always matches that of a regular join.

If the right side is within `spark.sql.autoBroadcastJoinThreshold`, Spark broadcasts it. The left
side is then not shuffled, so hot key detection is skipped.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType, StructType

from tallymill.functions.columns import zero_if_null, quoted
from tallymill.sources.records import from_records

JOIN_KINDS = ("inner", "left", "right", "full")
LOOKUP_KINDS = ("inner", "left", "left_semi", "left_anti")

HOT_KEY_ROWS = 10_000

_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 4
# Salt at most N keys per shuffle partition. Any other key has under 1/N of an average task's rows.
_HOT_KEYS_PER_PARTITION = 16


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join on `key` when either side may be skewed by hot keys or nulls.

    Hot keys are detected eagerly from the join key on both sides. If `left` is expensive to
    compute, pass a cheaper DataFrame with a similar key distribution as `profile` (inner and
    left joins only).
    """
    if how not in JOIN_KINDS:
        raise ValueError(
            f"Unknown join kind {how!r}; choose from {', '.join(JOIN_KINDS)}."
        )
    preserves_right = how in ("right", "full")
    if preserves_right and profile is not None:
        raise ValueError(
            f"A {how} join must look for hot keys in the left side itself."
        )
    if not preserves_right and _will_be_broadcast(right):
        return left.join(right, key, how)
    left_hot_keys, right_hot_keys = find_hot_keys(
        key, left if profile is None else profile, right
    )
    return _salted_join(left, right, key, how, left_hot_keys, right_hot_keys)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed fact table to a lookup table with few rows per key, such as an aggregate.

    Only `fact_df`, or `profile` if given, is sampled for hot keys, so `lookup_df` is computed
    only once.
    """
    if how not in LOOKUP_KINDS:
        raise ValueError(
            f"Unknown join kind {how!r}; choose from {', '.join(LOOKUP_KINDS)}."
        )
    if _will_be_broadcast(lookup_df):
        return fact_df.join(lookup_df, key, how)
    (hot_keys,) = find_hot_keys(key, fact_df if profile is None else profile)
    return _salted_join(fact_df, lookup_df, key, how, hot_keys, {})


def find_hot_keys(key: str, *dfs: DataFrame) -> list[dict]:
    """For each input, map keys with roughly `HOT_KEY_ROWS` rows or more to a salt bucket count.

    Row counts are estimated from a 1% sample. A key that is hot in several inputs is assigned to
    the one where it has the most rows. Buckets are allocated by a key's share of rows, so key and
    bucket totals are bounded by a multiple of the shuffle partition count at any table size.
    """
    num_partitions = int(dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = _HOT_KEYS_PER_PARTITION * num_partitions
    samples = [
        df.select(col(key).alias("key"), lit(index).alias("side"))
        .filter("key IS NOT NULL")
        .sample(_SAMPLE_FRACTION, seed=0)
        for index, df in enumerate(dfs)
    ]
    top_keys = (
        reduce(DataFrame.union, samples)
        .groupBy("key", "side")
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(max_hot_keys)
    )
    total = sum(count for *_, count in top_keys)
    hot_keys = [{} for _ in dfs]
    for value, side, count in top_keys:
        if not any(value in side_keys for side_keys in hot_keys):
            num_salts = math.ceil(max_hot_keys * count / total)
            hot_keys[side][value] = min(
                num_salts + 1, _SALTS_PER_PARTITION * num_partitions
            )
    return hot_keys


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot_keys: Mapping,
    right_hot_keys: Mapping,
) -> DataFrame:
    drops_null_keys = how in ("inner", "left_semi")
    if drops_null_keys and not left_hot_keys and not right_hot_keys:
        return left.join(right, key, how)
    left = _with_salt(
        left, key, "_left_copy", dealt=left_hot_keys, repeated=right_hot_keys
    )
    right = _with_salt(
        right, key, "_right_copy", dealt=right_hot_keys, repeated=left_hot_keys
    )
    joined_df = left.join(right, [key, "_slice"], how)
    if how in ("left", "right", "full"):
        # Drop unmatched replicas: the hot key exists on the other side, just not in this bucket.
        joined_df = joined_df.filter(
            "(_left_copy IS NOT NULL AND _right_copy IS NOT NULL) "
            "OR NOT coalesce(_left_copy, _right_copy)"
        )
    return joined_df.drop("_slice", "_left_copy", "_right_copy")


def _with_salt(
    df: DataFrame, key: str, replica_flag_col: str, *, dealt: Mapping, repeated: Mapping
) -> DataFrame:
    """Salt null keys and keys in `dealt`; replicate keys in `repeated` to all their buckets."""
    # The partition ID separates identical rows. Unlike a random salt, it does not depend on row
    # order, so a retried task assigns the same salts.
    atomic_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salt = F.hash(*atomic_columns, spark_partition_id())
    if not dealt and not repeated:
        bucket = when(isnull(key), salt).otherwise(0)
        return df.withColumns({"_slice": bucket, replica_flag_col: lit(False)})

    salt_counts = [
        (value, dealt.get(value), repeated.get(value)) for value in (*dealt, *repeated)
    ]
    schema = (
        StructType([df.schema[key]]).add("_dealt", "integer").add("_copies", "integer")
    )
    bucket = when(isnull(key), col("_salt")).otherwise(
        zero_if_null(pmod("_salt", "_dealt"))
    )
    target_buckets = coalesce(sequence(lit(0), col("_copies") - 1), array(bucket))
    return (
        df.withColumn("_salt", salt)
        .join(
            broadcast(from_records(df.sparkSession, salt_counts, schema)), key, "left"
        )
        .withColumn("_slice", explode(target_buckets) if repeated else bucket)
        .withColumn(replica_flag_col, isnotnull("_copies"))
        .drop("_salt", "_dealt", "_copies")
    )
