"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from tallymill.llm import substring_dedup
from tallymill.llm.substring_dedup import remove_repeated_passages
from tallymill.operators import joins
from tests.llm.corpus import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            idx for start in duplicate_starts for idx in range(start, start + window)
        }
        remaining_words = [
            word for idx, word in enumerate(words) if idx not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


def generate_corpus_with_repeated_passages():
    rng = random.Random(3)
    passages = [generate_text(rng, length) for length in (34, 35, 36, 60, 60, 60, 90)]
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(1, 40)),
                rng.choice(passages),
                generate_text(rng, 20),
            ]
        )
        for _ in range(120)
    ]
    texts += [generate_text(rng, rng.randint(1, 300)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4)) for _ in range(60)
    ]
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=rng.randint(30, 90))) for _ in range(40)
    ]
    return [*enumerate([*texts, *passages]), *edge_case_rows()]


@pytest.mark.parametrize(
    ("window", "prefix_suffixes"),
    [(35, 1_000), (35, 8), (35, 1), (50, 3), (6, 4), (1, 5)],
)
def test_removed_words_equal_those_of_all_windows(documents, window, prefix_suffixes):
    rows = generate_corpus_with_repeated_passages()
    result = remove_repeated_passages(
        with_conflicting_columns(documents(*rows)),
        window=window,
        prefix_suffixes=prefix_suffixes,
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_substring_dedup(rows, window))


def test_hot_prefix_splitting_preserves_results(documents, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    test_removed_words_equal_those_of_all_windows(
        documents, window=35, prefix_suffixes=8
    )


def test_multiple_groups_per_task_preserve_results(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_TASKS_PER_PARTITION", 1)
    rows = generate_corpus_with_repeated_passages()
    result = remove_repeated_passages(
        documents(*rows), window=35, group_suffixes=10
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_substring_dedup(rows, 35))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(
    documents, as_if_large
):
    input_df = documents((1, " x\ta b c d\ny  z a b c"), (2, "b\nc  d"), (3, "A b c\n"))
    actual = {
        row.doc_id: (row.text, [tuple(span) for span in row.removed])
        for row in remove_repeated_passages(input_df, window=3).collect()
    }
    assert actual == {
        1: (" x\ty  z ", [(1, 5), (7, 10)]),
        2: ("", [(0, 3)]),
        3: ("A b c\n", []),
    }


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents()).count() == 0
