"""Connected components of a graph.

Implements the large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Long chains converge in a roughly logarithmic number of iterations,
and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallymill.operators.joins import lookup_join
from tallymill.operators.reshape import has_rows
from tallymill.storage import materialize, materialized, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge table with the minimum node of its `component`.

    Nodes that have only self-loops are omitted.
    """
    endpoint_columns = edges.columns
    current_edges = materialize(
        edges.select(
            greatest(*endpoint_columns).alias("high"),
            least(*endpoint_columns).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        with materialized(_large_star(current_edges)) as large_star_edges:
            release_materialized(current_edges)
            current_edges = materialize(_small_star(large_star_edges))
    leaves = current_edges.toDF("node", "component")
    return leaves.union(current_edges.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, _min_neighbours(edges), "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("has_lesser")
    )
    return not has_rows(degrees.filter("has_lesser AND links > 1"))
