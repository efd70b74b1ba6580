"""Recommend products to buyers based on co-purchases.

Each product has a ranked list of co-purchased products, and all buyers also share a best-seller
list. Each of a buyer's lists votes for its top k products that the buyer has not purchased,
however low they rank, and the k products with the highest total weight are recommended.

Lists are never truncated, yet the cost stays near k votes per purchase: they are scanned in rank
order in growing blocks, and a buyer's scan of a list stops once its votes are cast. Most votes
come from the list heads (the top-ranked entries). These are broadcast, so their votes are
computed and summed within the buyer's partition without being shuffled or materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_position,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallymill.analytics.articles import build_order_baskets
from tallymill.functions.columns import sum_columns
from tallymill.operators.itemsets import frequent_pairs
from tallymill.operators.joins import skew_join, lookup_join
from tallymill.operators.ranking import (
    top_k_per_group,
    with_row_number,
    with_group_row_number,
)
from tallymill.operators.reshape import has_rows
from tallymill.operators.sets import union_by_name
from tallymill.sales.lines import filter_paid_records
from tallymill.session import run_together
from tallymill.storage import materialize, release_materialized

# Maximum products per buyer collected into one row. Larger accounts are processed row by row.
OWNED_PER_ROW = 1_024
# Maximum number of entries to broadcast across all list heads, at 12 bytes each.
BROADCAST_ENTRIES = 5_000_000

# Products are indexed from 1 in SKU order, and each list's id is its product's index.
_BEST_SELLERS_LIST_ID = 0
_BLOCK_GROWTH = 16
_PURCHASES_PER_TASK = 500_000


def compute_co_purchase_weights(records_df: DataFrame) -> DataFrame:
    """Return each `sku`'s `companion`s, with the share of its baskets containing them as `weight`.

    One co-occurrence per pair is discounted as chance, so pairs seen only once have no weight.
    """
    directed_pairs = expr(
        "stack(2, item_a, item_b, baskets_a, item_b, item_a, baskets_b)"
    )
    return (
        frequent_pairs(build_order_baskets(records_df), min_baskets=2)
        .select("baskets", directed_pairs.alias("sku", "companion", "own_baskets"))
        .selectExpr("sku", "companion", "(baskets - 1) / own_baskets AS weight")
    )


def recommend(records_df: DataFrame, k: int = 5) -> DataFrame:
    """Rank the top `k` products each buyer has not purchased, or all of them if fewer remain.

    Ties in total weight are broken by ascending `sku`.
    """
    paid_items_df = filter_paid_records(records_df).select(
        "customer_id", explode("items.sku").alias("sku")
    )
    customer_skus_df, co_purchases_df = run_together(
        records_df.sparkSession,
        lambda: materialize(paid_items_df.dropna().distinct()),
        lambda: materialize(compute_co_purchase_weights(records_df)),
    )
    n_purchases = customer_skus_df.count()
    products_df = materialize(_index_products(customer_skus_df, n_purchases))
    purchases_df, lists_df = run_together(
        records_df.sparkSession,
        lambda: materialize(
            _map_sku_to_index(customer_skus_df, products_df, "sku", "article")
        ),
        lambda: materialize(_build_ranked_lists(products_df, co_purchases_df)),
    )
    release_materialized(customer_skus_df, co_purchases_df)
    n_partitions = max(
        records_df.sparkSession.sparkContext.defaultParallelism,
        n_purchases // _PURCHASES_PER_TASK,
    )
    votes_df = _compute_all_votes(
        purchases_df, lists_df, products_df.count() + 1, k, n_partitions
    )
    release_materialized(purchases_df, lists_df)
    top_k_df = top_k_per_group(
        _sum_votes(votes_df), ["customer_id"], [desc("weight"), "article"], k
    )
    recommendations_df = materialize(top_k_df.drop("weight"))
    return lookup_join(recommendations_df, products_df, "article").select(
        "customer_id", "place", "sku"
    )


def _index_products(purchases_df: DataFrame, n_purchases: int) -> DataFrame:
    """Index each `sku` as `article`, with its share of all purchases as its best-seller weight."""
    popularity_df = purchases_df.groupBy("sku").agg(
        (count("*") / max(n_purchases, 1)).alias("weight")
    )
    return with_row_number(popularity_df, ["sku"]).selectExpr(
        "sku", "int(place) AS article", "weight"
    )


def _map_sku_to_index(
    df: DataFrame, products_df: DataFrame, sku_col: str, index_col: str
) -> DataFrame:
    return lookup_join(
        df, products_df.select("sku", "article").toDF(sku_col, index_col), sku_col
    ).drop(sku_col)


def _build_ranked_lists(
    products_df: DataFrame, co_purchases_df: DataFrame
) -> DataFrame:
    """Rank the entries of the best-seller and co-purchase lists by descending weight."""
    best_sellers_df = products_df.select(
        lit(_BEST_SELLERS_LIST_ID).alias("list"), "article", "weight"
    )
    indexed_pairs_df = _map_sku_to_index(
        _map_sku_to_index(co_purchases_df, products_df, "sku", "list"),
        products_df,
        "companion",
        "article",
    )
    entries_df = union_by_name(best_sellers_df, indexed_pairs_df)
    lists_df = with_group_row_number(entries_df, "list", [-col("weight"), "article"])
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    return lists_df.withColumn("weight", col("weight").cast("decimal(18,15)"))


def _compute_all_votes(
    purchases_df: DataFrame,
    lists_df: DataFrame,
    n_lists: int,
    k: int,
    n_partitions: int,
) -> DataFrame:
    """Return the votes for all buyers, split by `customer_id` into `n_partitions` partitions."""
    depth = min(8 * k, max(2 * k, BROADCAST_ENTRIES // n_lists))
    purchase_counts_df = purchases_df.groupBy("customer_id").count()
    large_buyers_df, heads_df = run_together(
        purchases_df.sparkSession,
        lambda: materialize(
            purchase_counts_df.filter(col("count") > OWNED_PER_ROW).drop("count")
        ),
        lambda: materialize(_get_list_heads(lists_df, depth)),
    )
    regular_buyer_groups = lookup_join(
        purchases_df, large_buyers_df, "customer_id", "left_anti"
    ).groupBy("customer_id")
    buyers_df = materialize(
        regular_buyer_groups.agg(collect_list("article").alias("owned"))
    )
    candidates_df = _select_head_candidates(
        buyers_df.repartition(n_partitions, "customer_id"),
        heads_df,
        k,
        n_lists * depth <= BROADCAST_ENTRIES,
    )
    pending_df = union_by_name(
        candidates_df.filter("NOT settled").select("customer_id", "list"),
        lookup_join(purchases_df, large_buyers_df, "customer_id").withColumnRenamed(
            "article", "list"
        ),
        large_buyers_df.withColumn("list", lit(_BEST_SELLERS_LIST_ID)),
    )
    scan_votes_df = _scan_list_blocks(pending_df, lists_df, purchases_df, k)
    weight = col("weights")[array_position("articles", col("article")) - 1]
    head_votes_df = candidates_df.filter("settled").withColumn(
        "article", explode("picks")
    )
    return union_by_name(
        head_votes_df.select("customer_id", "article", weight.alias("weight")),
        scan_votes_df.repartition(n_partitions, "customer_id"),
    )


def _get_list_heads(lists_df: DataFrame, depth: int) -> DataFrame:
    """Return one row per list with its top `depth` entries. `goes_on` flags longer lists."""
    entry = when(col("place") <= depth, struct("place", "article", "weight"))
    return (
        lists_df.filter(col("place") <= depth + 1)
        .groupBy("list")
        .agg(
            sort_array(collect_list(entry)).alias("head"), F.max("place").alias("last")
        )
        .selectExpr(
            "list",
            "head.article AS articles",
            "head.weight AS weights",
            f"last > {depth} goes_on",
        )
    )


def _select_head_candidates(
    buyers_df: DataFrame, heads_df: DataFrame, k: int, broadcast: bool
) -> DataFrame:
    """Select `picks` per buyer and list, marked `settled` if no entry past the head can qualify."""
    buyer_lists_df = buyers_df.withColumn(
        "list", explode(array_append("owned", _BEST_SELLERS_LIST_ID))
    )
    if broadcast:
        joined_df = buyer_lists_df.join(F.broadcast(heads_df), "list")
    else:
        joined_df = lookup_join(buyer_lists_df, heads_df, "list")
    candidates_df = joined_df.withColumn(
        "picks", F.slice(array_except("articles", "owned"), 1, k)
    )
    return candidates_df.withColumn("settled", ~col("goes_on") | (size("picks") == k))


def _scan_list_blocks(
    pending_df: DataFrame, lists_df: DataFrame, purchases_df: DataFrame, k: int
) -> DataFrame:
    """Scan each buyer's pending lists until they yield `k` votes or end, then sum the votes."""
    pending_df = materialize(pending_df.withColumn("votes_left", lit(k)))
    buyers_df = materialize(pending_df.select("customer_id").distinct())
    buyer_purchases_df = materialize(
        lookup_join(purchases_df, buyers_df, "customer_id", "left_semi")
    )
    vote_dfs, offset, depth = [], 0, 2 * k
    while not vote_dfs or has_rows(pending_df):
        block_df = lists_df.filter(col("place").between(offset + 1, depth))
        vote_dfs.append(
            materialize(
                _compute_block_votes(pending_df, block_df, buyer_purchases_df, k)
            )
        )
        remaining_lists_df = lists_df.filter(col("place") == depth + 1).select("list")
        next_pending_df = materialize(
            _filter_pending_buyers(pending_df, vote_dfs[-1], remaining_lists_df)
        )
        release_materialized(pending_df)
        pending_df = next_pending_df
        offset = depth
        depth = depth * _BLOCK_GROWTH
    release_materialized(buyers_df, buyer_purchases_df, pending_df)
    return _sum_votes(union_by_name(*vote_dfs))


def _sum_votes(votes_df: DataFrame) -> DataFrame:
    return votes_df.groupBy("customer_id", "article").agg(*sum_columns("weight"))


def _compute_block_votes(
    pending_df: DataFrame, block_df: DataFrame, purchases_df: DataFrame, k: int
) -> DataFrame:
    entries_df = skew_join(
        pending_df, block_df.withColumnRenamed("place", "rank"), "list"
    )
    unpurchased_df = entries_df.join(
        purchases_df, ["customer_id", "article"], "left_anti"
    )
    return (
        top_k_per_group(unpurchased_df, ["customer_id", "list"], ["rank"], k)
        .filter("place <= votes_left")
        .select("customer_id", "list", "article", "weight")
    )


def _filter_pending_buyers(
    pending_df: DataFrame, votes_df: DataFrame, remaining_lists_df: DataFrame
) -> DataFrame:
    remaining_votes_df = (
        union_by_name(pending_df, votes_df.withColumn("votes_left", lit(-1)))
        .groupBy("customer_id", "list")
        .agg(*sum_columns("votes_left"))
        .filter("votes_left > 0")
    )
    return lookup_join(
        remaining_votes_df, remaining_lists_df, "list", "left_semi", profile=pending_df
    )
