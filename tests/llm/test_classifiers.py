"""Tests for the quality and toxicity classifiers on held-out synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.boosting import fit_boosted_trees
from tallymill.llm.calibration import fit_isotonic
from tallymill.llm.quality_classifier import (
    FourierFeatures,
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tallymill.llm.text_statistics import STATISTICS, compute_text_statistics
from tallymill.llm.toxicity import fit_toxicity_model, score_toxicity
from tallymill.llm.toxicity_features import Lexicon, extract_toxicity_features
from tests.llm.corpus import (
    SYLLABLES,
    edge_case_rows,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)

CLASSIFIERS = [score_quality, score_toxicity]


def junk(rng, text):
    words = text.split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#$%&") * 3 for word in words),
            " ".join(word.upper() + "!!" for word in words[:10] * 4),
            " | ".join(words),
            " ".join(word for word in words[:6] for _ in range(12)),
        ]
    )


def abusive(rng, text):
    # The insults are synthetic: one stem that is in no lexicon, with random suffixes.
    words = text.split()
    for _ in range(rng.randint(2, 5)):
        words.insert(
            rng.randrange(len(words)), "grolk" + "".join(rng.choices(SYLLABLES, k=3))
        )
    return " ".join(words)


def generate_labelled_texts(corrupt_text, corrupted_label, count=600):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(20, 250)) for _ in range(count)]
    return [
        (
            (doc_id, corrupt_text(rng, text), corrupted_label)
            if doc_id % 4 == 0
            else (doc_id, text, 1 - corrupted_label)
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture
def labels(table):
    return lambda *rows: table("doc_id long, label int", *rows)


@pytest.mark.parametrize(
    ("score", "spoil", "spoiled_label"),
    [(score_quality, junk, 0), (score_toxicity, abusive, 1)],
)
def test_classifies_held_out_texts(documents, labels, score, spoil, spoiled_label):
    rows = generate_labelled_texts(spoil, spoiled_label)
    train_labels = [(doc_id, label) for doc_id, _, label in rows[:400]]
    input_rows = [*(row[:2] for row in rows), *edge_case_rows()]
    scored_rows = score(
        with_conflicting_columns(documents(*input_rows)),
        labels(
            *train_labels,
            *train_labels[:50],
            (1, None),
            (None, 1),
            (9010, 1 - spoiled_label),
            (777_777, 0),
        ),
    ).collect()

    assert sorted_rows(row[:1] for row in scored_rows) == sorted_rows(
        row[:1] for row in input_rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    scores = dict(scored_rows)
    assert [scores[blank_doc_id] for blank_doc_id in (9001, 9002, 9003)] == [0, 0, 0]
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in rows[400:]])
        >= 0.98
    )


@pytest.mark.parametrize("score", CLASSIFIERS)
def test_missing_or_single_class_labels_give_constant_score(documents, labels, score):
    input_df = documents((1, "Some words."), (2, "Some other words here."))
    for train_labels, expected in [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]:
        scores = [row.score for row in score(input_df, labels(*train_labels)).collect()]
        assert scores == pytest.approx([expected] * 2, abs=1e-3)


@pytest.mark.parametrize("score", CLASSIFIERS)
def test_empty_input_returns_no_rows(documents, labels, score):
    assert score(documents(), labels((1, 1))).collect() == []


def test_drops_low_quality_documents_and_preserves_columns(documents, labels):
    rows = generate_labelled_texts(junk, 0, count=200)
    input_df = with_conflicting_columns(
        documents(*(row[:2] for row in rows), (999, None))
    )
    filtered_df = drop_low_quality(
        input_df, labels(*((doc_id, label) for doc_id, _, label in rows[:150]))
    )
    expected_df = documents(*((doc_id, text) for doc_id, text, label in rows if label))
    assert sorted_rows(filtered_df) == sorted_rows(
        with_conflicting_columns(expected_df)
    )


def test_weights_solve_normal_equations_over_all_rows(documents, labels, as_if_large):
    doc_ids, texts, targets = zip(*generate_labelled_texts(junk, 0, count=100))
    statistics_df = compute_document_statistics(documents(*zip(doc_ids, texts)))
    model = fit_quality_model(
        statistics_df, labels(*zip(doc_ids, targets)), n_features=32, ridge=0.5
    )
    features = model.features.apply(compute_text_statistics(pa.array(texts)))
    centred_targets = np.array(targets) - np.mean(targets)
    regularized_gram = features.T @ features + 0.5 * np.eye(32)
    assert regularized_gram @ model.weights == pytest.approx(
        features.T @ centred_targets
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, 2.0, seed=1).apply(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_computes_statistics_for_short_text():
    actual = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["x", "a a B\na a B", None]))[1],
        )
    )
    expected = {
        "distinct_words": 2 / 6,
        "doubled_words": 2 / 6,
        "distinct_lines": 1 / 2,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert actual["capitals"] ** 2 == pytest.approx(2 / 11)


def test_detects_toxicity_at_end_of_long_text_with_capped_training_sample(
    documents, labels
):
    doc_ids, texts, targets = zip(*generate_labelled_texts(abusive, 1))
    model = fit_toxicity_model(
        documents(*zip(doc_ids, texts)),
        labels(*zip(doc_ids, targets)),
        max_training_rows=300,
    )
    rng = random.Random(7)
    long_text = generate_text(rng, 5_000)
    input_df = documents(
        (1, long_text), (2, f"{long_text} {abusive(rng, 'The end.')} grolkba")
    )
    scores = dict(input_df.select("doc_id", model.score("text")).collect())
    assert scores[1] < 0.5 < scores[2]


def test_toxicity_features_capture_obfuscated_and_targeted_insults():
    # Synthetic test examples.
    texts = pa.array(
        ["You are an 1d10t!!", "An idiot, said I. " + "so " * 4 + "you", "Idiot"]
    )
    features = extract_toxicity_features(
        texts, Lexicon(np.empty(0, np.int64), np.empty(0))
    )
    insults, _, targeted, proximity, _, _, _, exclamations, obfuscated, _ = features[
        :, -10:
    ].T.tolist()
    assert (insults, targeted, proximity) == ([1, 1, 1], [1, 0, 0], [1 / 4, 1 / 8, 0])
    assert exclamations == obfuscated == [1 / 4, 0, 0]


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (3_000, 3))
    targets = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    trees = fit_boosted_trees(
        features[:2_000], targets[:2_000].astype(float), feature_share=0.7
    )
    assert np.mean((trees.margins(features[2_000:]) > 0) == targets[2_000:]) > 0.97


def test_isotonic_fit_pools_violators_and_ties():
    scores = np.array([1.0, 2, 3, 3, 4, 5])
    outcomes = np.array([0.0, 1, 1, 0, 0, 1])
    calibrated = fit_isotonic(scores, outcomes).apply(np.array([0, 1.5, 2, 3, 4, 9]))
    assert calibrated == pytest.approx([0, 0.25, 0.5, 0.5, 0.5, 1], abs=1e-3)
    assert (np.diff(calibrated) > 0).all()
