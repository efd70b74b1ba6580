"""Predict the probability that an order is refunded.

A logistic regression is fitted on order size and on the refund history of the order's channel,
customer and products. The model consists of two tables, so it can be saved, and new orders are
scored using only joins and arithmetic.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    substring_index,
    when,
)

from tallymill.functions.coercion import is_negative
from tallymill.operators.joins import lookup_join
from tallymill.sales.orders import get_full_order_lines
from tallymill.sources.records import from_records
from tallymill.storage import materialize

TRAIT_KINDS = ("channel", "customer", "sku")
FEATURES = ("log_gross", "log_lines", *TRAIT_KINDS)

# Smoothing pseudo-count: shrinks the refund rate of traits with few orders toward the base rate.
_PRIOR_ORDERS = 20


def extract_order_features(records_df: DataFrame) -> DataFrame:
    """Return each full order's `file_date`, size and categorical `traits`, e.g. `channel:web`."""
    orders_df = (
        get_full_order_lines(records_df)
        .groupBy("order_id", "file_date", "channel", "customer_id")
        .agg(
            log1p(greatest(F.sum("line_gross"), lit(0))).alias("log_gross"),
            log(count("*")).alias("log_lines"),
            # The lines come from a single record, so the array is no larger than its input.
            collect_set(concat(lit("sku:"), "item_sku")).alias("skus"),
        )
    )
    order_level_traits = array(
        concat_ws(":", lit("channel"), "channel"),
        concat_ws(":", lit("customer"), "customer_id"),
    )
    traits = concat(order_level_traits, "skus").alias("traits")
    return orders_df.select("order_id", "file_date", "log_gross", "log_lines", traits)


def label_orders(orders_df: DataFrame, refunds_df: DataFrame) -> DataFrame:
    """Add `refunded`: whether the order has a refund with a negative amount."""
    refunded_ids_df = (
        refunds_df.filter(is_negative("amount")).select("order_id").distinct()
    )
    labelled_df = orders_df.join(
        refunded_ids_df.withColumn("refunded", lit(True)), "order_id", "left"
    )
    return labelled_df.fillna({"refunded": False})


@dataclass(frozen=True)
class RefundRiskModel:
    """Order and refund counts per trait (`history`), and the regression `parameters` by name."""

    history: DataFrame
    parameters: dict[str, float]

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> Self:
        """Fit the model on labelled order features. The input is scanned several times."""
        label = col("refunded").cast("int")
        n_orders, n_refunded = labelled_df.agg(count("*"), count_if("refunded")).first()
        base_rate = (n_refunded + 1) / (n_orders + 2)
        history_df = materialize(
            labelled_df.select(explode("traits").alias("trait"), "refunded")
            .groupBy("trait")
            .agg(count("*").alias("orders"), F.sum(label).alias("refunds"))
        )
        if not 0 < n_refunded < n_orders:
            return cls(history_df, {"base_rate": base_rate})

        # Exclude each order from its own trait counts to avoid target leakage.
        leave_one_out_df = _join_trait_history(labelled_df, history_df).withColumns(
            {"orders": col("orders") - 1, "refunds": col("refunds") - label}
        )
        train_df = _build_features(leave_one_out_df, base_rate, "refunded").select(
            label.alias("label"), array_to_vector(array(*FEATURES)).alias("features")
        )
        lr_model = LogisticRegression(
            regParam=1e-4, standardization=False, tol=1e-4
        ).fit(materialize(train_df))
        weights = dict(zip(FEATURES, map(float, lr_model.coefficients)))
        return cls(
            history_df,
            {"base_rate": base_rate, "intercept": lr_model.intercept, **weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        parameters = spark.read.parquet(f"{path}/parameters").first().asDict()
        return cls(spark.read.parquet(f"{path}/history"), parameters)

    def save(self, path: str) -> None:
        """Write the model to a directory, overwriting any existing model."""
        parameters_df = from_records(self.history.sparkSession, [self.parameters])
        self.history.write.mode("overwrite").parquet(f"{path}/history")
        parameters_df.write.mode("overwrite").parquet(f"{path}/parameters")

    def score(self, orders_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Predict a `risk` from 0 to 1 from order features, keeping `passthrough_cols`.

        A model trained on a single class returns the base rate for every order.
        """
        base_rate = self.parameters["base_rate"]
        if "intercept" not in self.parameters:
            return orders_df.select(
                "order_id", *passthrough_cols, lit(base_rate).alias("risk")
            )
        terms = (col(name) * self.parameters[name] for name in FEATURES)
        risk = 1 / (1 + exp(-sum(terms, lit(self.parameters["intercept"]))))
        features_df = _build_features(
            _join_trait_history(orders_df, self.history), base_rate, *passthrough_cols
        )
        return features_df.select("order_id", *passthrough_cols, risk.alias("risk"))


def score_recent_orders(
    records_df: DataFrame, refunds_df: DataFrame, cutoff_date: date, model_path: str
) -> DataFrame:
    """Train on orders with a `file_date` before the cutoff, save the model, and score the rest."""
    orders_df = materialize(
        label_orders(extract_order_features(records_df), refunds_df)
    )
    is_recent = col("file_date") >= cutoff_date
    RefundRiskModel.fit(orders_df.filter(~is_recent)).save(model_path)
    model = RefundRiskModel.load(records_df.sparkSession, model_path)
    return model.score(orders_df.filter(is_recent), "refunded")


def _join_trait_history(orders_df: DataFrame, history_df: DataFrame) -> DataFrame:
    traits_df = orders_df.withColumn("trait", explode("traits")).drop("traits")
    return lookup_join(traits_df, history_df, "trait", "left").fillna(
        {"orders": 0, "refunds": 0}
    )


def _build_features(
    traits_df: DataFrame, base_rate: float, *passthrough_cols: str
) -> DataFrame:
    """Target-encode each kind of trait as its mean shift in refund log-odds from the base rate."""
    smoothed_rate = (col("refunds") + _PRIOR_ORDERS * base_rate) / (
        col("orders") + _PRIOR_ORDERS
    )
    log_odds_shift = _log_odds(smoothed_rate) - _log_odds(lit(base_rate))
    trait_kind = substring_index("trait", ":", 1)
    return (
        traits_df.groupBy("order_id", "log_gross", "log_lines", *passthrough_cols)
        .agg(
            *[
                avg(when(trait_kind == name, log_odds_shift)).alias(name)
                for name in TRAIT_KINDS
            ]
        )
        .fillna(0.0, TRAIT_KINDS)
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
