"""Frequent itemset mining with exact support counts.

A self-join is quadratic in basket size, which is prohibitive for very large baskets. Four
optimizations avoid that without affecting the counts:

1. Items below the minimum support are pruned, as they cannot be part of a frequent pair.
2. Candidate pairs are generated from small baskets, then looked up in the large ones.
3. A pair absent from small baskets can be frequent only if both items are frequent in large
   baskets. Only those items are paired within large baskets, in independently counted tiles.
4. The `min_baskets - 1` largest baskets cannot make a pair frequent by themselves. They are never
   expanded into pairs; candidates from all other baskets are looked up in them instead.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tallymill.functions.columns import fingerprint, sum_columns
from tallymill.operators.joins import skew_join, lookup_join
from tallymill.operators.reshape import has_rows
from tallymill.session import run_together
from tallymill.storage import materialize, release_materialized

# Maximum size of a small basket, and the approximate number of items per tile of a large one.
TILE_SIZE = 128


@dataclass(frozen=True)
class Baskets:
    """Basket contents and counts, materialized because each mining run reads them repeatedly.

    Attributes:
        members: The distinct (`basket`, `item`) rows.
        sizes: Each `basket` with its `size`.
        items: Each `item` with the number of `baskets` that contain it.
    """

    members: DataFrame
    sizes: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize (`basket`, `item`) rows and their counts, dropping nulls and duplicates."""
        members = materialize(df.dropna().distinct())
        sizes, items = run_together(
            df.sparkSession,
            lambda: materialize(
                members.groupBy("basket").agg(F.count("*").alias("size"))
            ),
            lambda: materialize(
                members.groupBy("item").agg(F.count("*").alias("baskets"))
            ),
        )
        return cls(members, sizes, items)

    def count(self) -> int:
        """Count the baskets."""
        return self.sizes.count()

    def split(self, items: DataFrame, tile_size: int) -> tuple[DataFrame, DataFrame]:
        """Filter `members` to `items` and return the small-basket and large-basket rows."""
        members = lookup_join(self.members, items.select("item"), "item", "left_semi")
        large_baskets = materialize(
            self.sizes.filter(col("size") > tile_size).select("basket")
        )
        return (
            members.join(large_baskets, "basket", "left_anti"),
            materialize(members.join(large_baskets, "basket", "left_semi")),
        )


def frequent_pairs(
    baskets: Baskets, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find item pairs that occur in at least `min_baskets` baskets.

    Returns `item_a` < `item_b`, the pair's support count in `baskets`, and each item's support
    count in `baskets_a` and `baskets_b`.
    """
    frequent_items = baskets.items.filter(col("baskets") >= min_baskets)
    small_members, large_members = baskets.split(frequent_items, tile_size)
    pair_counts = _sum_pair_counts(_pairs(small_members.withColumn("tiles", lit(1))))
    if has_rows(large_members):
        pair_counts = _add_large_basket_counts(
            materialize(pair_counts), large_members, min_baskets, tile_size
        )
    return (
        pair_counts.filter(col("baskets") >= min_baskets)
        .join(frequent_items.toDF("item_a", "baskets_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def frequent_sets(
    baskets: Baskets, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find all itemsets of two or more `items` that occur in at least `min_baskets` `baskets`.

    Itemsets grow by one item per iteration. In small baskets, each occurrence of a frequent itemset
    stores its candidate extensions. In large baskets, extensions are looked up from the frequent
    pairs of its last item instead, so row and task sizes do not grow with basket size.
    """
    pairs = materialize(frequent_pairs(baskets, min_baskets, tile_size))
    level = pairs.select(
        array("item_a").alias("stem"), col("item_b").alias("item"), "baskets"
    )
    paired_items = level.select(explode(_extended_itemset()).alias("item")).distinct()
    small_members, large_members = baskets.split(paired_items, tile_size)
    extensions = pairs.selectExpr("item_a AS item", "item_b AS partner")

    def extend_large_basket_itemsets(occurrences: DataFrame) -> DataFrame:
        joined_df = skew_join(occurrences, extensions, "item")
        candidates = joined_df.select(
            "basket", _extended_itemset().alias("stem"), col("partner").alias("item")
        )
        return materialize(
            candidates.join(large_members, ["basket", "item"], "left_semi")
        )

    small_occurrences = _extend_small_basket_itemsets(
        small_members.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("stem"), "rest", lit(1).alias("baskets")),
        level,
    )
    large_occurrences = extend_large_basket_itemsets(
        large_members.withColumn("stem", F.slice(array("item"), 1, 0))
    )
    levels = [level]
    # A larger itemset requires two frequent itemsets that differ only in their last item.
    while has_rows(level.groupBy("stem").count().filter("count > 1")):
        previous_occurrences = (small_occurrences, large_occurrences)
        large_occurrences = extend_large_basket_itemsets(
            large_occurrences.join(level, ["stem", "item"], "left_semi")
        )
        level = materialize(
            _generate_candidates(small_occurrences)
            .select("stem", "item", "baskets")
            .union(large_occurrences.select("stem", "item", lit(1)))
            .groupBy("stem", "item")
            .agg(*sum_columns("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        levels.append(level)
        small_occurrences = _extend_small_basket_itemsets(small_occurrences, level)
        release_materialized(*previous_occurrences)
    release_materialized(small_occurrences, large_occurrences, large_members)
    return reduce(DataFrame.union, levels).select(
        _extended_itemset().alias("items"), "baskets"
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, large_members: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Add support from large baskets to the pair counts from small baskets."""
    item_counts = materialize(
        large_members.groupBy("item").agg(F.count("*").alias("holders"))
    )
    frequent_items = item_counts.filter(col("holders") >= min_baskets).select("item")
    frequent_members = lookup_join(large_members, frequent_items, "item", "left_semi")
    sizes = materialize(
        frequent_members.groupBy("basket").agg(F.count("*").alias("size"))
    )
    largest_baskets = sizes.orderBy(desc("size"), "basket").limit(
        max(min_baskets - 1, 0)
    )
    num_tiles = ceil(col("size") / tile_size).cast("int").alias("tiles")
    remaining_baskets = sizes.join(largest_baskets, "basket", "left_anti").select(
        "basket", num_tiles
    )
    tiled_members = frequent_members.join(remaining_baskets, "basket")
    largest_baskets_by_item = materialize(
        frequent_members.join(largest_baskets, "basket", "left_semi")
        .groupBy("item")
        .agg(collect_list("basket").alias("largest"))
    )

    # Each remaining pair has an item found in few large baskets. Probe those for the other item.
    min_item_count = least("holders_a", "holders_b")
    a_is_rarer = expr("holders_a <= holders_b")
    candidate_pairs = (
        pair_counts.join(item_counts.toDF("item_a", "holders_a"), "item_a")
        .join(item_counts.toDF("item_b", "holders_b"), "item_b")
        .filter(
            (min_item_count < min_baskets)
            & (col("baskets") + min_item_count >= min_baskets)
        )
        .withColumn("item", when(a_is_rarer, col("item_a")).otherwise(col("item_b")))
    )
    matched_pairs = (
        candidate_pairs.join(large_members, "item")
        .withColumn("item", when(a_is_rarer, col("item_b")).otherwise(col("item_a")))
        .join(large_members, ["basket", "item"], "left_semi")
        .select("item_a", "item_b", lit(1))
    )
    overlap_count = size(coalesce(array_intersect("largest_a", "largest_b"), array()))
    return (
        _sum_pair_counts(pair_counts.union(_pairs(tiled_members)).union(matched_pairs))
        .join(largest_baskets_by_item.toDF("item_a", "largest_a"), "item_a", "left")
        .join(largest_baskets_by_item.toDF("item_b", "largest_b"), "item_b", "left")
        .select("item_a", "item_b", (col("baskets") + overlap_count).alias("baskets"))
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(*sum_columns("baskets"))


def _pairs(members: DataFrame) -> DataFrame:
    """Generate item pairs for each pair of a basket's `tiles`, including each tile with itself."""
    item_tile = pmod(F.hash("item"), "tiles")
    other_tile = col("other")
    tile_pairs = (
        members.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .groupBy(
            "basket",
            least(item_tile, other_tile).alias("low"),
            greatest(item_tile, other_tile).alias("high"),
        )
        .agg(
            collect_list(when(item_tile <= other_tile, col("item"))).alias("low_items"),
            collect_list(when(item_tile >= other_tile, col("item"))).alias(
                "high_items"
            ),
        )
    )
    return (
        tile_pairs.withColumn("x", explode("low_items"))
        .withColumn("y", explode("high_items"))
        .filter("low < high OR x < y")
        .selectExpr(
            "least(x, y) AS item_a", "greatest(x, y) AS item_b", "1L AS baskets"
        )
    )


def _generate_candidates(occurrences: DataFrame) -> DataFrame:
    """Extend the prefix `stem` with each item in `rest`, emitting one row per subsequent `item`."""
    suffix = F.slice("rest", col("index") + 2, size("rest"))
    return (
        occurrences.select("*", posexplode("rest").alias("index", "item"))
        .withColumn("stem", _extended_itemset())
        .withColumn("item", explode(suffix))
    )


def _extend_small_basket_itemsets(
    occurrences: DataFrame, level: DataFrame
) -> DataFrame:
    """Extend each `stem` by one item and prune `rest` to its frequent extensions in `level`.

    Identical occurrences are merged, and a hash of `rest` distinguishes the remaining ones.
    """
    merged_df = occurrences.groupBy("stem", "rest").agg(*sum_columns("baskets"))
    return materialize(
        _generate_candidates(merged_df.withColumn("origin", fingerprint("rest")))
        .select("origin", "stem", "item", "baskets")
        .join(level, ["stem", "item"], "left_semi")
        .groupBy("origin", "stem", "baskets")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 1)
        .drop("origin")
    )


def _extended_itemset() -> Column:
    return array_append("stem", col("item"))
