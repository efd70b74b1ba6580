"""Tests that skew-safe joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from tallymill.operators import joins
from tallymill.operators.joins import (
    JOIN_KINDS,
    LOOKUP_KINDS,
    skew_join,
    find_hot_keys,
    lookup_join,
)
from tallymill.session import changed_settings
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_join_input(spark, value_col, *key_counts):
    """Build a join input with the given row count per key, including many duplicate rows."""
    values_sql = ", ".join(
        f"({'NULL' if key is None else repr(key)}, {count})"
        for key, count in key_counts
    )
    keys_df = spark.sql(
        f"SELECT key, explode(sequence(1, size)) AS n FROM VALUES {values_sql} t(key, size)"
    )
    return keys_df.select("key", (col("n") % 50).alias(value_col))


@pytest.fixture
def left(spark):
    hot_keys = [("hot", 30_000), ("hot, alone", 20_000), (None, 20_000)]
    return make_join_input(
        spark, "a", *hot_keys, ("hot on the right", 2), ("plain", 3), ("left only", 2)
    )


@pytest.fixture
def right(spark):
    rare_keys = [("hot", 2), ("plain", 2), ("right only", 1), (None, 3)]
    return make_join_input(spark, "b", ("hot on the right", 25_000), *rare_keys)


def count_row_occurrences(df):
    return set(df.groupBy(df.columns).count().collect())


def test_detects_hot_keys_per_join_side(left, right):
    hot_keys = find_hot_keys("key", left, right)
    assert list(map(set, hot_keys)) == [{"hot", "hot, alone"}, {"hot on the right"}]


@pytest.mark.parametrize("how", JOIN_KINDS)
def test_skew_join_equals_plain_join(left, right, how):
    assert count_row_occurrences(
        skew_join(left, right, "key", how)
    ) == count_row_occurrences(left.join(right, "key", how))


@pytest.mark.parametrize("how", LOOKUP_KINDS)
def test_lookup_join_equals_plain_join(left, right, how):
    assert count_row_occurrences(
        lookup_join(left, right, "key", how)
    ) == count_row_occurrences(left.join(right, "key", how))


def test_inaccurate_skew_profile_does_not_change_result(spark, left, right):
    profile = make_join_input(spark, "c", ("plain", 20_000), ("right only", 20_000))
    joined = skew_join(left, right, "key", "left", profile=profile)
    assert count_row_occurrences(joined) == count_row_occurrences(
        left.join(right, "key", "left")
    )


def test_hot_and_null_keys_are_spread_across_partitions(left, right):
    joined = skew_join(left, right, "key", "full").withColumn(
        "task", spark_partition_id()
    )
    partitions = dict(joined.groupBy("key").agg(count_distinct("task")).collect())
    assert min(partitions["hot"], partitions["hot on the right"], partitions[None]) >= 6
    assert partitions["plain"] == 1


def test_hot_key_count_is_limited_only_by_partition_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    facts = spark.range(3_000_000).select((col("id") % 1_500).alias("key"))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        (salt_counts,) = find_hot_keys("key", facts)
    assert len(salt_counts) == 1_500
    assert 2 <= min(salt_counts.values()) <= max(salt_counts.values()) <= 5


def test_small_side_is_broadcast_without_salting(spark, left, table):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        physical_plan = get_physical_plan(
            skew_join(left, table("key string", "hot"), "key")
        )
    assert "BroadcastHashJoin" in physical_plan
    assert "_slice" not in physical_plan


def test_rejects_invalid_arguments(left, right):
    with pytest.raises(ValueError, match="Unknown join kind"):
        skew_join(left, right, "key", "cross")
    with pytest.raises(ValueError, match="left side itself"):
        skew_join(left, right, "key", "full", profile=left)
