"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallymill.llm import jaccard_families
from tallymill.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from tallymill.llm.jaccard_tiles import join_tile
from tallymill.operators import joins
from tests.llm.corpus import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_jaccard_components(rows, n, threshold):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n, 0) + 1)
        } - {()}

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{idx} for idx in range(len(rows))]
    link_counts = [0] * len(rows)
    valid_indices = [
        idx
        for idx, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[idx]
    ]
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(threshold):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for idx in (merged := components[a] | components[b]):
                components[idx] = merged
    return [
        (
            doc_id,
            len(shingle_sets[idx]),
            min(rows[member][0] for member in components[idx]),
            link_counts[idx],
        )
        for idx, (doc_id, _) in enumerate(rows)
    ]


def generate_near_duplicate_corpus():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 5))
        for _ in range(150)
    ]
    base_text = chained_text = generate_text(rng, 120)
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(150)]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 1) for _ in range(60)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(150)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    ("n", "threshold", "slice_shingles"),
    [(3, "0.9", 400_000), (5, "0.8", 4_000), (2, "0.5", 2_000), (3, "1", 400_000)],
)
def test_links_and_components_equal_those_of_all_pairs(
    documents, n, threshold, slice_shingles
):
    rows = generate_near_duplicate_corpus()
    result_df = find_similar_documents(
        with_conflicting_columns(documents(*rows)),
        shingle_words=n,
        threshold=float(threshold),
        slice_shingles=slice_shingles,
    )
    assert sorted_rows(result_df.select(RESULT_COLUMNS)) == sorted_rows(
        brute_force_jaccard_components(rows, n, threshold)
    )


def test_hot_key_splitting_preserves_results(documents, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    test_links_and_components_equal_those_of_all_pairs(
        documents, 3, "0.8", slice_shingles=5_000
    )


def test_similarity_threshold_is_inclusive(documents, as_if_large):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{idx}" for idx in range(count))

    texts = [
        make_numbered_text("a", 12),
        make_numbered_text("a", 11),
        make_numbered_text("b", 11),
        make_numbered_text("b", 10),
    ]
    result_df = find_similar_documents(
        documents(*enumerate(texts)), shingle_words=3, threshold=0.9
    )
    expected = [(0, 10, 0, 1), (1, 9, 0, 1), (2, 9, 2, 0), (3, 8, 3, 0)]
    assert sorted_rows(result_df.select(RESULT_COLUMNS)) == expected


def test_large_near_duplicate_cluster_skips_cross_slice_comparisons(
    documents, monkeypatch
):
    def join_diagonal_tile(tile, *args):
        assert (
            tile["low_slice"][0] == tile["high_slice"][0]
        ), "slices were compared with each other"
        return join_tile(tile, *args)

    monkeypatch.setattr(jaccard_families, "join_tile", join_diagonal_tile)
    words = generate_text(random.Random(15), 200).split()
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(6_000)
    ]
    result_df = find_similar_documents(
        documents(*enumerate(texts)), slice_shingles=20_000
    )
    assert sorted_rows(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 5_999, 6_000)
    ]


def test_keeps_one_row_per_component_and_preserves_columns(documents):
    rng = random.Random(2)
    text = generate_text(rng, 300)
    other_text = generate_text(rng, 300)
    expected_rows = [
        (1, text),
        (4, other_text),
        (4, "another text"),
        (5, None),
        (6, ""),
        (None, text),
    ]
    input_df = with_conflicting_columns(
        documents(*expected_rows, (1, text), (2, text), (3, text + " more"))
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted_rows(deduplicated_df) == sorted_rows(
        with_conflicting_columns(documents(*expected_rows))
    )


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents()).count() == 0


def test_rejects_zero_threshold(documents):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_documents(documents(), threshold=0)
