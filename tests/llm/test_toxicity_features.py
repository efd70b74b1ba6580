"""Tests for dense toxicity features, using synthetic texts and a synthetic lexicon."""

import numpy as np
import pyarrow as pa

from tallymill.llm.toxicity_features import (
    N_FEATURES,
    STEM_BYTES,
    Lexicon,
    extract_toxicity_features,
    deobfuscate_words,
    hash_word_terms,
)

TEXTS = [
    "grobla groblu grobli",
    "grobla zarnku plimfi",
    "grob grob",
    "",
    "nothing of the kind",
]


def features(texts):
    stems = hash_word_terms(deobfuscate_words(pa.array(["grobl zarnk plimf"])))[
        1 + STEM_BYTES.index(5)
    ]
    return extract_toxicity_features(
        pa.array(texts), Lexicon(stems, np.full(len(stems), 0.5))
    )


def test_variants_of_one_stem_score_higher_than_distinct_stems():
    one_stem, three_stems = features(TEXTS[:2])
    diff_mask = one_stem != three_stems
    assert (one_stem[diff_mask].tolist(), three_stems[diff_mask].tolist()) == (
        [1.5],
        [0.5],
    )


def test_features_are_independent_of_batching():
    batch_features = features(TEXTS)
    assert batch_features.shape == (len(TEXTS), N_FEATURES)
    assert np.array_equal(
        batch_features, np.vstack([features([text]) for text in TEXTS])
    )
