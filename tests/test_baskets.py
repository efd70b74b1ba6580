"""Tests for frequent itemsets and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from tallymill.operators import itemsets
from tallymill.operators.components import connected_components
from tallymill.operators.itemsets import Baskets, frequent_pairs, frequent_sets
from tests.support import assert_rows


def generate_random_baskets(sizes, catalogue):
    rng = random.Random(3)
    return [sorted(rng.sample(range(catalogue), size)) for size in sizes]


@pytest.fixture
def stored(table):
    def build_baskets(baskets):
        rows = [(f"b{i}", item) for i, items in enumerate(baskets) for item in items]
        return Baskets.of(
            table("basket string, item bigint", *rows, *rows[:3], (None, 1))
        )

    return build_baskets


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_pair_counts_match_brute_force_with_tiling_and_lookups(stored, min_baskets):
    baskets = generate_random_baskets(
        [1, 2, 3, 4] * 10 + [9, 17, 25, 30, 40], catalogue=45
    )
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert_rows(
        frequent_pairs(stored(baskets), min_baskets, tile_size=4),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_oversized_basket_is_counted_without_pair_expansion(spark):
    items_df = spark.range(60_000).toDF("item")
    oversized_df = items_df.select(lit("runaway").alias("basket"), "item")
    two_item_baskets_df = items_df.select(
        (col("item") / 2).cast("int").cast("string"), "item"
    )
    result_df = frequent_pairs(
        Baskets.of(oversized_df.union(two_item_baskets_df)), min_baskets=2
    )
    assert_rows(
        result_df.groupBy(expr("item_b - item_a"), "baskets").count(), [(1, 2, 30_000)]
    )


def test_oversized_basket_is_not_expanded_when_large_baskets_share_its_items(
    stored, monkeypatch
):
    row_counts, original_pairs = [], itemsets._pairs

    def pairs_spy(members_df):
        row_counts.append(original_pairs(members_df).count())
        return original_pairs(members_df)

    monkeypatch.setattr(itemsets, "_pairs", pairs_spy)
    five_item_baskets = [range(start, start + 5) for start in range(0, 200, 5)]
    result_df = frequent_pairs(
        stored([range(200), *five_item_baskets]), min_baskets=2, tile_size=4
    )
    assert_rows(
        result_df,
        [
            (*pair, 2, 2, 2)
            for basket in five_item_baskets
            for pair in combinations(basket, 2)
        ],
    )
    assert sum(row_counts) == 10 * len(five_item_baskets)


def test_many_oversized_baskets_avoid_quadratic_expansion(spark):
    # Self-joining these baskets would generate two billion pairs.
    items_df = spark.range(200_000).toDF("item")
    oversized_df = items_df.select(-1 - floor(col("item") / 20_000), "item")
    triple_dfs = [
        items_df.select(floor(col("item") / 3) * 2 + copy, "item") for copy in (0, 1)
    ]
    baskets = Baskets.of(
        oversized_df.union(triple_dfs[0]).union(triple_dfs[1]).toDF("basket", "item")
    )
    result_df = (
        frequent_sets(baskets, min_baskets=3)
        .groupBy(F.size("items"), "baskets")
        .count()
    )
    # Six triples span two oversized baskets and yield one frequent pair each.
    # The last group has only two items, which adds a seventh pair.
    assert_rows(result_df, [(3, 3, 66_660), (2, 3, 3 * 66_660 + 7)])


@pytest.mark.parametrize("tile_size", [1, 4, 128])
def test_finds_frequent_itemsets_of_every_size(stored, tile_size):
    baskets = generate_random_baskets([1, 2, 3, 4, 5, 6] * 5 + [9], catalogue=9)
    itemset_counts = Counter(
        subset
        for items in baskets
        for size in range(2, 10)
        for subset in combinations(items, size)
    )
    expected = [
        (subset, count) for subset, count in itemset_counts.items() if count >= 3
    ]
    assert max(len(subset) for subset, _ in expected) >= 5
    assert_rows(frequent_sets(stored(baskets), 3, tile_size), expected)


def test_connected_components_of_path_cycle_and_star_graphs(table):
    nodes = random.Random(4).sample(range(1000), 90)
    path = nodes[:40]
    cycle = nodes[40:50]
    star = nodes[50:]
    edges = [
        *pairwise(path),
        *pairwise([*cycle, cycle[0]]),
        *((max(star), n) for n in star),
    ]
    assert_rows(
        connected_components(table("a int, b int", *edges, *edges[:5])),
        [
            (node, min(component))
            for component in (path, cycle, star)
            for node in component
        ],
    )
