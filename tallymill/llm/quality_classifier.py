"""Quality classifier using kernel ridge regression on document-level text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the
fit linear. Each partition accumulates the normal equations for its labelled rows, so all labels
are used and only one fixed-size matrix is collected to the driver. Scores are then calibrated by
isotonic regression on each row's exact leave-one-out prediction.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    stddev_pop,
)

from tallymill.llm.arrays import list_column_to_matrix, matrix_to_list_column
from tallymill.llm.calibration import Calibration, fit_isotonic
from tallymill.llm.frames import (
    select_id_and_text,
    limit_arrow_batches,
    average_labels_by_id,
    empty_if_null,
    stored,
)
from tallymill.llm.text_statistics import STATISTICS, compute_text_statistics
from tallymill.storage import release_materialized

_MAX_Z_SCORE = 4
_MIN_STDDEV = 0.01
_CALIBRATION_BINS_PER_UNIT = 1_000


class FourierFeatures(NamedTuple):
    """Random feature map approximating a Gaussian kernel on standardized statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        stddevs: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        """Sample frequencies for `n_features` features, one per sine and cosine pair."""
        shape = (len(means), n_features // 2)
        return cls(
            means, stddevs, np.random.default_rng(seed).normal(0, 1 / bandwidth, shape)
        )

    def apply(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        z_scores = (statistics - self.means) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


class QualityModel(NamedTuple):
    """A fitted quality classifier, a few kilobytes in size."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    calibration: Calibration

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, or 0 for texts with no words."""
        raw_scores = self.base_rate + self.features.apply(statistics) @ self.weights
        return self.calibration.apply(raw_scores) * (
            statistics[:, STATISTICS.index("log_words")] > 0
        )

    def score(self, text: Column | str) -> Column:
        """Score a text column."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(compute_text_statistics(texts)))

        return quality(empty_if_null(text))


def score_quality(documents: DataFrame, labels: DataFrame, **fit_options) -> DataFrame:
    """Train on `labels` (`doc_id`, `label` 0 or 1) and return `doc_id` and `score` for every row.

    A score depends only on the full text, and a null or blank text scores 0. Every row is scored,
    including those with null or duplicate ids. Null labels are ignored and multiple labels for
    one id are averaged; with no labels, all non-blank texts score 0.5. Other columns are ignored,
    and empty input returns an empty result. `fit_options` are passed to `fit_quality_model`.
    """
    statistics = stored(compute_document_statistics(documents))
    model = fit_quality_model(statistics, labels, **fit_options)

    @arrow_udf("double")
    def predict_quality(rows: pa.Array) -> pa.Array:
        return pa.array(model.predict(list_column_to_matrix(rows, len(STATISTICS))))

    return statistics.select("doc_id", predict_quality("statistics").alias("score"))


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, *, threshold: float = 0.3, **fit_options
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least `threshold`, preserving all columns.

    The texts are read twice, once for training and once for filtering, to avoid shuffling them.
    """
    model = fit_quality_model(
        compute_document_statistics(documents), labels, **fit_options
    )
    return documents.filter(model.score("text") >= threshold)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return the `doc_id` and `statistics` array for each row."""

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return matrix_to_list_column(compute_text_statistics(texts))

    limit_arrow_batches(documents.sparkSession)
    return select_id_and_text(documents).select(
        "doc_id", compute_statistics("text").alias("statistics")
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all labelled rows from `compute_document_statistics`.

    `bandwidth` is measured in standard deviations.
    """
    training_data = stored(
        statistics.join(average_labels_by_id(labels), "doc_id").drop("doc_id")
    )
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    base_rate, means, stddevs = training_data.agg(
        coalesce(avg("label"), lit(0.5)),
        array(*(coalesce(avg(column), lit(0.0)) for column in columns)),
        array(*(greatest(stddev_pop(column), lit(_MIN_STDDEV)) for column in columns)),
    ).first()
    features = FourierFeatures.draw(
        np.array(means), np.array(stddevs), n_features, bandwidth, seed
    )
    gram, moments = _build_normal_equations(training_data, features, base_rate)
    gram_inverse = _invert(gram + ridge * np.eye(len(gram)))
    weights = (gram_inverse * moments).sum(axis=1)
    calibration = _calibrate(training_data, features, base_rate, weights, gram_inverse)
    release_materialized(training_data)
    return QualityModel(features, base_rate, weights, calibration)


def _build_normal_equations(
    training_data: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Accumulate Z'Z and Z'y within each partition, then sum across partitions by matrix row."""
    n_features = 2 * features.frequencies.shape[1]

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, n_features + 1))
        for batch in batches:
            total += list_column_to_matrix(batch["sums"], n_features + 1).sum(axis=0)
        yield pa.record_batch(
            {"row": batch["row"][:1], "sums": matrix_to_list_column(total)}
        )

    schema = "row long, sums array<double>"
    rows = (
        training_data.mapInArrow(
            partial(_compute_partition_sums, features, base_rate), schema
        )
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    equations = np.zeros((n_features, n_features + 1))
    equations[rows["row"].to_numpy()] = list_column_to_matrix(
        rows["sums"], n_features + 1
    )
    return equations[:, :-1], equations[:, -1]


def _compute_partition_sums(
    features: FourierFeatures, base_rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_features = 2 * features.frequencies.shape[1]
    sums = np.zeros((n_features, n_features + 1))
    for batch in batches:
        feature_matrix = features.apply(
            list_column_to_matrix(batch["statistics"], len(STATISTICS))
        )
        sums += feature_matrix.T @ np.column_stack(
            [feature_matrix, batch["label"].to_numpy() - base_rate]
        )
    if sums.any():
        yield pa.record_batch(
            {"row": np.arange(n_features), "sums": matrix_to_list_column(sums)}
        )


def _invert(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    `np.linalg.inv` can deadlock in OpenBLAS after a process forks, which happens on Spark startup.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for pivot in range(len(matrix)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, len(matrix) :]


def _calibrate(
    training_data: DataFrame,
    features: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> Calibration:
    """Fit an isotonic calibration on leave-one-out predictions, grouped into fixed-width bins."""

    @arrow_udf("double")
    def predict_leave_one_out(rows: pa.Array, labels: pa.Array) -> pa.Array:
        feature_matrix = features.apply(list_column_to_matrix(rows, len(STATISTICS)))
        leverage = (feature_matrix @ gram_inverse * feature_matrix).sum(axis=1)
        raw_scores = (
            base_rate + feature_matrix @ weights - leverage * labels.to_numpy()
        ) / (1 - leverage)
        bins = np.round(raw_scores.clip(-1, 2) * _CALIBRATION_BINS_PER_UNIT)
        return pa.array(bins / _CALIBRATION_BINS_PER_UNIT)

    bins = (
        training_data.select(
            predict_leave_one_out("statistics", "label").alias("score"), "label"
        )
        .groupBy("score")
        .agg(avg("label"), count("*"))
        .toArrow()
    )
    return fit_isotonic(*(column.to_numpy() for column in bins.columns))
