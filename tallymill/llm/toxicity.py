"""A toxicity classifier: boosted trees over the dense features from `extract_toxicity_features`.

The lexicon is learned from the labels, so it covers whatever languages the corpus contains.
Featurizing a row with a lexicon built from that row would leak its label. The training rows are
therefore split into folds, and each fold is featurized with a lexicon built from the other folds.
The isotonic calibration is likewise fitted only on out-of-fold scores.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallymill.llm.arrays import (
    list_column_to_matrix,
    distinct,
    lookup,
    matrix_to_list_column,
    split_batches,
    slice_by_text_size,
)
from tallymill.llm.boosting import BoostedTrees, fit_boosted_trees
from tallymill.llm.calibration import Calibration, fit_isotonic
from tallymill.llm.frames import (
    select_id_and_text,
    limit_arrow_batches,
    average_labels_by_id,
    empty_if_null,
    stored,
)
from tallymill.llm.toxicity_features import (
    FORMS_PER_TEXT,
    N_FEATURES,
    WEIGHT_TIERS,
    Lexicon,
    extract_toxicity_features,
    deobfuscate_words,
    hash_word_terms,
)
from tallymill.storage import release_materialized

_FOLDS = 5
# Z-score of the Wilson bound used to weight terms (95% confidence).
_CONFIDENCE_Z_SCORE = 1.96


class ToxicityModel(NamedTuple):
    """A fitted classifier. Its size is bounded by `max_terms`."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Null or blank texts score 0."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = [
                extract_toxicity_features(texts[rows], self.lexicon)
                for rows in slice_by_text_size(texts)
            ]
            features = np.vstack([np.empty((0, N_FEATURES)), *chunks])
            return pa.array(self.calibration.apply(self.trees.margins(features)))

        return when(
            empty_if_null(text).rlike(r"\S"), toxicity(empty_if_null(text))
        ).otherwise(0.0)


def score_toxicity(documents: DataFrame, labels: DataFrame, **fit_options) -> DataFrame:
    """Train on `labels` (`doc_id`, `label` 0 or 1) and return each row's `doc_id` and `score`.

    A score depends only on the full text, and null or blank texts score 0. Every row is scored,
    including those with null or duplicate ids. Null labels are ignored, and multiple labels for
    one id or text are averaged; with no labels, all texts score 0.5. Other columns are ignored,
    and empty input yields an empty result. `fit_options` are passed to `fit_toxicity_model`.
    """
    model = fit_toxicity_model(documents, labels, **fit_options)
    return select_id_and_text(documents).select(
        "doc_id", model.score("text").alias("score")
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 40_000,
    max_terms: int = 200_000,
    **tree_options,
) -> ToxicityModel:
    """Fit on at most `max_training_rows` labelled documents, sampled by a hash of their ids.

    The lexicon is built from the `max_terms` terms with the highest document frequency among the
    sampled toxic documents. Only the counts of these terms and one small feature vector per
    document are collected to the driver.
    """
    limit_arrow_batches(documents.sparkSession)
    sample_df = _sample_training_data(
        select_id_and_text(documents), labels, max_training_rows
    )
    terms = _get_top_toxic_terms(sample_df, max_terms)
    fold_counts = _count_terms(sample_df, terms)
    total_counts = fold_counts.sum(axis=1)
    lexicons = [
        _build_lexicon(terms, total_counts - fold_counts[:, fold])
        for fold in range(_FOLDS)
    ]
    schema = "text_hash long, fold long, label double, features array<double>"
    table = (
        sample_df.mapInArrow(partial(_extract_fold_features, lexicons), schema)
        .toArrow()
        .sort_by("text_hash")
    )
    release_materialized(sample_df)

    features = list_column_to_matrix(table["features"], N_FEATURES)
    folds = table["fold"].to_numpy()
    targets = table["label"].to_numpy()
    out_of_fold_margins = np.zeros(len(features))
    for fold in range(_FOLDS):
        trees = fit_boosted_trees(
            features[folds != fold], targets[folds != fold], **tree_options
        )
        out_of_fold_margins[folds == fold] = trees.margins(features[folds == fold])
    trees = fit_boosted_trees(features, targets, **tree_options)
    return ToxicityModel(
        _build_lexicon(terms, total_counts),
        trees,
        fit_isotonic(out_of_fold_margins, targets),
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize a sample deduplicated by id and by text, so duplicates do not inflate counts."""
    labelled_df = stored(
        average_labels_by_id(labels).join(
            documents.select("doc_id").distinct(), "doc_id"
        )
    )
    sampling_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter so the final limit task gets about 2 * max_rows rows, not max_rows per partition.
    candidates_df = labelled_df.filter(
        sampling_key * labelled_df.count() <= 2 * max_rows
    )
    sampled_labels_df = candidates_df.orderBy(sampling_key, "doc_id").limit(max_rows)
    sample_df = stored(
        documents.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy(xxhash64("text").alias("text_hash"))
        .agg(F.max("text").alias("text"), avg("label").alias("label"))
        .withColumn("fold", pmod("text_hash", lit(_FOLDS)))
    )
    release_materialized(labelled_df)
    return sample_df


def _get_top_toxic_terms(sample_df: DataFrame, max_terms: int) -> np.ndarray:
    def extract_document_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = deobfuscate_words(batch["text"])
            terms = hash_word_terms(words)
            document_terms = [
                distinct(terms[:, start:end].ravel()) for start, end in words.spans()
            ]
            yield pa.record_batch({"term": np.concatenate(document_terms)})

    top_terms_df = (
        sample_df.filter("label >= 0.5")
        .mapInArrow(extract_document_terms, "term long")
        .groupBy("term")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "term")
        .limit(max_terms)
    )
    return top_terms_df.toArrow()["term"].to_numpy()


def _count_terms(sample_df: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Count the texts containing each term, by fold and label.

    A text counts once per distinct word matching the term, capped at `FORMS_PER_TEXT`: a stem
    that appears in several forms is stronger evidence than any number of repeats of one word.
    """
    count_cols = [f"count_{i}" for i in range(2 * _FOLDS)]

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(terms), len(count_cols)), np.int64)
        for batch in split_batches(batches):
            words = deobfuscate_words(batch["text"])
            batch_terms = hash_word_terms(words)
            row_indices = words.rows()
            _, form_indices = np.unique(batch_terms[0] + row_indices, return_index=True)
            term_indices = lookup(terms, batch_terms[:, form_indices].ravel()).reshape(
                len(batch_terms), len(form_indices)
            )
            row_term_keys, form_counts = np.unique(
                (row_indices[form_indices] << 32 | term_indices)[term_indices >= 0],
                return_counts=True,
            )
            col_indices = 2 * batch["fold"].to_numpy() + (
                batch["label"].to_numpy() >= 0.5
            )
            capped_counts = np.minimum(form_counts, FORMS_PER_TEXT)
            np.add.at(
                counts,
                (row_term_keys & 0xFFFFFFFF, col_indices[row_term_keys >> 32]),
                capped_counts,
            )
        nonzero_indices = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_indices, *counts[nonzero_indices].T], ["place", *count_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["place", *count_cols])
    totals = (
        sample_df.mapInArrow(count_partition_terms, schema)
        .groupBy("place")
        .sum(*count_cols)
        .toArrow()
    )
    term_indices, *columns = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(terms), len(count_cols)), np.int64)
    counts[term_indices] = np.column_stack(columns)
    return counts.reshape(len(terms), _FOLDS, 2)


def _build_lexicon(terms: np.ndarray, counts: np.ndarray) -> Lexicon:
    """Weight each term by the Wilson lower bound on the toxic fraction of texts containing it."""
    clean, toxic = counts.T
    total = np.maximum(clean + toxic, 1)
    z_squared = _CONFIDENCE_Z_SCORE**2
    margin = _CONFIDENCE_Z_SCORE * np.sqrt(toxic * clean / total + z_squared / 4)
    weights = (toxic + z_squared / 2 - margin) / (total + z_squared)
    meets_threshold = weights >= WEIGHT_TIERS[0]
    return Lexicon(terms[meets_threshold], weights[meets_threshold])


def _extract_fold_features(
    lexicons: list[Lexicon], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        folds = batch["fold"].to_numpy()
        for fold in distinct(folds):
            fold_batch = batch.filter(folds == fold)
            features = matrix_to_list_column(
                extract_toxicity_features(fold_batch["text"], lexicons[fold])
            )
            yield fold_batch.select(["text_hash", "fold", "label"]).append_column(
                "features", features
            )
