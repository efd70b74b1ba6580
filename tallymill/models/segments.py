"""Segment buyers by order frequency, average order value and average lines per order."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from tallymill.operators.reshape import has_rows
from tallymill.sales.orders import compute_full_order_totals
from tallymill.storage import materialize


def build_buyer_profiles(records_df: DataFrame) -> DataFrame:
    """Return each buyer's count of full orders, and the mean gross revenue and lines per order."""
    return (
        compute_full_order_totals(records_df)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders_count"),
            (F.sum("gross_revenue_eur").cast("double") / count("*")).alias(
                "mean_gross_eur"
            ),
            avg("line_count").alias("mean_lines"),
        )
    )


def segment_buyers(
    records_df: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyer profiles with k-means and add the cluster id as `segment`.

    Features are log-transformed and standardized. Otherwise gross revenue would dominate the
    distance, and a few very large buyers would each form their own cluster.
    """
    profiles_df = materialize(build_buyer_profiles(records_df))
    if not has_rows(profiles_df):
        return profiles_df.withColumn("segment", lit(0))
    log_features = [
        log("orders_count"),
        log("mean_lines"),
        log1p(greatest("mean_gross_eur", lit(0))),
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(_standardize(profiles_df, log_features))
    )
    k_means = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _standardize(df: DataFrame, features: list[Column]) -> Column:
    """Scale each feature to zero mean and unit variance, or to 0 if it is constant."""
    stats = df.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    return array(
        *[
            (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for feature, (mean, stddev) in zip(features, stats)
        ]
    )
