"""Product reports: sales rankings and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, size, when

from tallymill.operators.components import connected_components
from tallymill.operators.itemsets import Baskets, frequent_pairs, frequent_sets
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_k_per_group, with_running_total
from tallymill.operators.reshape import decimals_to_doubles
from tallymill.sales.customers import get_customer_cities
from tallymill.sales.lines import filter_paid_records
from tallymill.sales.orders import get_full_order_lines


def top_products_by_city(
    records: DataFrame, customers: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` products per city by gross revenue.

    An order counts once in each of its customer's cities.
    """
    totals = (
        lookup_join(
            _get_sold_lines(records),
            get_customer_cities(customers),
            "customer_id",
            profile=records,
        )
        .groupBy("city", "sku")
        .agg(
            F.sum("item_qty").alias("items_sold"),
            F.sum("line_gross").alias("gross_revenue_eur"),
        )
    )
    top_products = top_k_per_group(
        totals, ["city"], [desc("gross_revenue_eur"), "sku"], k
    )
    return decimals_to_doubles(top_products).select(
        "city", "place", "sku", "items_sold", "gross_revenue_eur"
    )


def classify_products_abc(
    records: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive gross revenue and assign each an ABC class.

    A product is class A if the cumulative revenue share of higher-ranked products is below
    `a_percent`, class B if it is below `b_percent`, and class C otherwise.
    """
    product_revenue = (
        _get_sold_lines(records)
        .groupBy("sku")
        .agg(F.sum("line_gross").alias("gross"))
        .filter("gross > 0")
    )
    running_total = col("running_total")
    grand_total = col("grand_total")
    scaled_prior_total = (running_total - col("gross")) * 100
    revenue_class = (
        when(scaled_prior_total < grand_total * a_percent, "A")
        .when(scaled_prior_total < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return with_running_total(product_revenue, [desc("gross"), "sku"], "gross").select(
        "sku",
        "place",
        col("gross").cast("double").alias("gross_revenue_eur"),
        (running_total.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        revenue_class.alias("revenue_class"),
    )


def build_order_baskets(records: DataFrame) -> Baskets:
    """Build one basket per order from the SKUs in all of its paid records, regardless of price."""
    order_skus = filter_paid_records(records).select("order_id", explode("items.sku"))
    return Baskets.of(order_skus.toDF("basket", "item"))


def find_frequent_pairs(records: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that appear in at least `min_baskets` baskets, with their `lift`.

    Lift is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = build_order_baskets(records)
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        frequent_pairs(baskets, min_baskets)
        .withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})
        .withColumn(
            "lift", col("baskets").cast("double") * baskets.count() / marginal_product
        )
    )


def find_frequent_itemsets(
    records: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return frequent itemsets of two or more products.

    An itemset must appear in at least `min_baskets` baskets and in at least a `min_support`
    fraction of all baskets.
    """
    baskets = build_order_baskets(records)
    min_count = max(min_baskets, math.ceil(baskets.count() * min_support))
    return frequent_sets(baskets, min_count).select(
        col("items").alias("skus"), size("items").alias("set_size"), "baskets"
    )


def cluster_product_bundles(
    records: DataFrame, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Cluster all products into bundles, each identified by its lowest SKU.

    Two products share an edge if they co-occur in at least `min_baskets` baskets and the Jaccard
    similarity of their basket sets is at least `min_jaccard`. Each connected component is a bundle.
    """
    baskets = build_order_baskets(records)
    union_size = col("baskets_a") + col("baskets_b") - col("baskets")
    edges = frequent_pairs(baskets, min_baskets).filter(
        col("baskets") * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    components = connected_components(edges.select("item_a", "item_b")).toDF(
        "sku", "bundle"
    )
    bundle_sizes = components.groupBy("bundle").agg(count("*").alias("bundle_size"))
    return (
        baskets.items.select(col("item").alias("sku"))
        .join(lookup_join(components, bundle_sizes, "bundle"), "sku", "left")
        .select("sku", coalesce("bundle", "sku").alias("bundle"), "bundle_size")
        .fillna({"bundle_size": 1})
    )


def _get_sold_lines(records: DataFrame) -> DataFrame:
    lines = get_full_order_lines(records).filter("item_sku IS NOT NULL")
    return lines.select(
        "customer_id", col("item_sku").alias("sku"), "item_qty", "line_gross"
    )
