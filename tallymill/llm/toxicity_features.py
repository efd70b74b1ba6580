"""Dense document-level toxicity features: lexicon matches, second-person targeting and style."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import lookup
from tallymill.llm.words import Words

# Common insults in English, French, German and Spanish. The rest of the lexicon is learned.
INSULTS = """
    bastard coward creep dumb fool freak idiot idiots imbecile jerk liar loser moron scum stupid
    abruti connard crétin débile imbécile ordure
    abschaum depp dummkopf trottel vollidiot
    estúpido gilipollas idiota imbécil tonto
"""
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself u ur
    tu toi vous votre
    du dich dir dein deine euch
    tú usted ustedes vosotros
"""

# A term is a whole word or a byte prefix (stem), which also matches unseen inflections.
STEM_BYTES = (4, 5, 6, 7, 8)
# Lexicon hits are counted separately at each of these minimum weights.
WEIGHT_TIERS = (0.3, 0.45, 0.6, 0.8)
# Maximum number of distinct word forms counted per stem in one text.
FORMS_PER_TEXT = 3
N_FEATURES = 2 * (2 * len(WEIGHT_TIERS) + 1) + 11

_NEAR_WORDS = 5
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = dict(zip("013457@$", "oieastas"))
_LEETSPEAK_PATTERN = r"[013457@$](?:(?=[a-zA-Z])|(?<=[a-zA-Z].)(?=[013457@$][a-zA-Z]))"
_MASKED_WORD = r"[a-zA-Z][0-9@$*#!]{1,3}[a-zA-Z]"
_SPELLED_OUT_WORD = r"\b(?:[a-zA-Z][ ._*-]){3,}[a-zA-Z]\b"


class Lexicon(NamedTuple):
    """Hashed terms, each weighted from 0 to 1 by how reliably it indicates toxicity."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Return the weight of each term, or 0 if it is not in the lexicon."""
        return np.append(self.weights, 0)[lookup(self.terms, terms.ravel())].reshape(
            terms.shape
        )


def deobfuscate_words(texts: pa.Array) -> Words:
    """Decode leetspeak (`1d10t` becomes `idiot`) and tokenize into normalized words."""
    pattern = re.compile(_LEETSPEAK_PATTERN)
    decoded = [
        pattern.sub(lambda match: _LEETSPEAK_MAP[match[0]], text)
        for text in texts.to_pylist()
    ]
    return Words.plain(pa.array(decoded, pa.large_string()))


def hash_word_terms(words: Words) -> np.ndarray:
    """Hash the terms of all words: whole words in the first row, then one row per stem length."""
    stems = [words.hashes(length) + np.uint64(length) for length in STEM_BYTES]
    return np.array([words.hashes(), *stems]).view(np.int64)


def extract_toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute `N_FEATURES` features per text. `texts` must not contain nulls."""
    words = deobfuscate_words(texts)
    terms = hash_word_terms(words)
    row_indices = words.rows()
    word_counts = np.maximum(words.counts, 1)
    weights = lexicon.weigh(terms)

    def count_per_text(selector: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[selector], minlength=len(texts))

    lexicon_features = []
    for word_weights in (weights[0], weights[1:].max(axis=0)):
        hits = [count_per_text(word_weights >= tier) for tier in WEIGHT_TIERS]
        matched = np.flatnonzero(word_weights)
        lexicon_features += [
            *hits,
            *(hits / word_counts),
            _row_maxima(word_weights[matched], row_indices[matched], len(texts)),
        ]

    is_insult = _is_in_word_list(INSULTS, terms[0])
    abusive_indices = np.flatnonzero(
        is_insult | (weights.max(axis=0) >= WEIGHT_TIERS[2])
    )
    distances = _nearest_target_distances(
        abusive_indices,
        np.flatnonzero(_is_in_word_list(SECOND_PERSON, terms[0])),
        row_indices,
    )
    return np.column_stack(
        [
            *lexicon_features,
            _max_stem_scores(terms, weights, row_indices, len(texts)),
            count_per_text(is_insult),
            count_per_text(is_insult) / word_counts,
            count_per_text(abusive_indices[distances <= _NEAR_WORDS]),
            _row_maxima(1 / (1 + distances), row_indices[abusive_indices], len(texts)),
            *_extract_style_features(texts, word_counts),
        ]
    )


def _is_in_word_list(word_list: str, hashes: np.ndarray) -> np.ndarray:
    return (
        lookup(Words.plain(pa.array([word_list])).hashes().view(np.int64), hashes) >= 0
    )


def _row_maxima(values: np.ndarray, row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    maxima = np.zeros(n_rows)
    np.maximum.at(maxima, row_indices, values)
    return maxima


def _max_stem_scores(
    terms: np.ndarray, weights: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each text's highest term score: its weight times its number of forms in that text.

    Several forms of one stem are a stronger signal than as many chance hits on different stems.
    """
    matched = np.flatnonzero(weights.any(axis=0))
    row_term_keys = terms[:, matched] + (row_indices[matched] << 32)
    _, form_indices = np.unique(row_term_keys[0], return_index=True)
    _, stem_indices, form_counts = np.unique(
        row_term_keys[:, form_indices], return_inverse=True, return_counts=True
    )
    form_counts = np.minimum(form_counts, FORMS_PER_TEXT)[stem_indices].reshape(
        len(terms), len(form_indices)
    )
    return _row_maxima(
        (weights[:, matched[form_indices]] * form_counts).max(axis=0),
        row_indices[matched[form_indices]],
        n_rows,
    )


def _nearest_target_distances(
    positions: np.ndarray, targets: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or inf if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbors = targets.take([next_indices - 1, next_indices], mode="clip")
    return np.where(
        row_indices[neighbors] == row_indices[positions],
        np.abs(neighbors - positions),
        np.inf,
    ).min(axis=0)


def _extract_style_features(
    texts: pa.Array, word_counts: np.ndarray
) -> list[np.ndarray]:
    """Compute uppercase, punctuation and obfuscation rates on the raw texts."""
    byte_counts = Words(texts).byte_counts()

    def count_chars(chars: str) -> np.ndarray:
        return byte_counts[:, list(chars.encode())].sum(axis=1)

    patterns = (r"[!?]{2,}", _MASKED_WORD, _SPELLED_OUT_WORD)
    return [
        count_chars(string.ascii_uppercase)
        / np.maximum(count_chars(string.ascii_letters), 1),
        count_chars(string.punctuation) / word_counts,
        count_chars("!?") / word_counts,
        *(
            pc.count_substring_regex(texts, pattern).to_numpy() / word_counts
            for pattern in patterns
        ),
    ]
