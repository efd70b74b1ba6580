"""Tests for benchmark decontamination, with its index checked against brute-force BM25 scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallymill.llm.bm25 import BlockMaxIndex
from tallymill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from tests.llm.corpus import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


def brute_force_bm25_scores(entries, queries):
    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for word, term_freq in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            matched_weight = sum(
                weight for word, weight in weights.items() if word in query
            )
            yield (query_id, entry_id), matched_weight / sum(weights.values())


@pytest.mark.parametrize("threshold", [0.013, 0.21, 0.47, 0.93])
def test_block_max_wand_matches_brute_force_above_threshold(threshold):
    rng = np.random.default_rng(0)

    def sample_words(count):
        return (rng.zipf(1.3, count) % 500).astype(np.uint64)

    entries = [sample_words(rng.integers(1, 40)) for _ in range(203)]
    queries = [set(sample_words(rng.integers(0, 150))) for _ in range(700)]
    index = BlockMaxIndex(entries)
    query_terms = [
        (query_id, term)
        for query_id, query in enumerate(queries)
        for term in index.terms(np.array(list(query), np.uint64))
        if term >= 0
    ]
    hits = index.search(*np.array(query_terms).T, threshold)
    expected = {
        key: s for key, s in brute_force_bm25_scores(entries, queries) if s >= threshold
    }
    assert len(hits) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 5_000])
def test_detects_injected_items_without_false_positives(documents, table, shard_bytes):
    # Synthetic benchmark items.
    rng = random.Random(8)
    items = [
        (
            n,
            generate_text(rng, rng.randint(20, 50)),
            generate_text(rng, rng.randint(1, 9)),
        )
        for n in range(40)
    ]
    items += [
        (40, generate_text(rng, 400), generate_text(rng, 30)),
        (41, "The", "of"),
        (42, None, None),
    ]
    items += [(None, generate_text(rng, 30), None), items[0]]

    def get_item_text(index):
        return " ".join(filter(None, items[index][1:]))

    def pad_text(passage, prefix_words=150):
        return f"{generate_text(rng, prefix_words)} {passage} {generate_text(rng, 80)}"

    leak_cases = [
        (get_item_text(0), [0]),
        (
            pad_text(get_item_text(1).upper().replace(",", " —").replace(" ", " \n")),
            [1],
        ),
        (pad_text(apply_random_edits(rng, get_item_text(2), 2)), [2]),
        (pad_text(items[3][1]), [3]),
        (pad_text(get_item_text(4)) + " " + pad_text(get_item_text(5)), [4, 5]),
        (pad_text(get_item_text(6), prefix_words=40_000), [6]),
        (pad_text(get_item_text(40)), [40]),
        (pad_text(" ".join(get_item_text(40).split()[100:170])), [40]),
        (pad_text(get_item_text(43)), [None]),
        *(
            (pad_text(get_item_text(7), prefix_words), [7])
            for prefix_words in range(1, 140, 3)
        ),
    ]
    reordered_text = " ".join(sorted(get_item_text(8).split()))
    clean_texts = [
        pad_text(reordered_text),
        pad_text(items[9][2]),
        *(generate_text(rng, 500) for _ in range(100)),
    ]
    clean_rows = [*enumerate(clean_texts, start=1000), *edge_case_rows()]
    input_df = with_conflicting_columns(
        documents(*enumerate(text for text, _ in leak_cases), *clean_rows)
    )

    leaks_df = find_leaks(
        input_df, table(BENCHMARK_ITEM_SCHEMA, *items), shard_bytes=shard_bytes
    )
    expected = [
        *enumerate(ids for _, ids in leak_cases),
        *((doc_id, []) for doc_id, _ in clean_rows),
    ]
    assert sorted_rows(leaks_df.select("doc_id", "leaks.item_id")) == sorted_rows(
        expected
    )
    leaks = dict(leaks_df.collect())
    assert tuple(leaks[0][0]) == pytest.approx((0, 1, 1, 1))
    assert leaks[3][0][2:] == (1, 0)

    filtered_df = drop_contaminated(
        input_df, table(BENCHMARK_ITEM_SCHEMA, *items), shard_bytes=shard_bytes
    )
    assert sorted_rows(filtered_df) == sorted_rows(
        with_conflicting_columns(documents(*clean_rows))
    )


def test_finds_exact_ngram_matches_regardless_of_threshold():
    rng = np.random.default_rng(1)
    entries = [
        (rng.zipf(1.3, rng.integers(1, 40)) % 500).astype(np.uint64) for _ in range(60)
    ]
    ngrams = [
        (entry_id, set(entry[start : start + 5]))
        for entry_id, entry in enumerate(entries)
        for start in range(max(len(entry) - 4, 1))
    ]
    scores = dict(brute_force_bm25_scores(entries, [ngram for _, ngram in ngrams]))
    thresholds = dict.fromkeys(range(len(entries)), 0.9)
    for query_id, (entry_id, _) in enumerate(ngrams):
        thresholds[entry_id] = min(
            thresholds[entry_id], scores[query_id, entry_id] - 1e-12
        )

    index = BlockMaxIndex(entries, sure_run=5)
    query_terms = [
        (query_id, term)
        for query_id, (_, ngram) in enumerate(ngrams)
        for term in index.terms(np.array(list(ngram), np.uint64))
    ]
    hits = {
        (query_id, entry_id)
        for query_id, entry_id, _ in index.search(*np.array(query_terms).T, 0.9)
    }
    assert hits == {key for key, score in scores.items() if score >= thresholds[key[1]]}


def test_detects_all_excerpts_and_standalone_answers_of_long_items(documents, table):
    # Synthetic benchmark items.
    rng = random.Random(21)
    items = [
        (n, generate_text(rng, 50 + 10 * n), generate_text(rng, 9)) for n in range(8)
    ]
    excerpts = [(n, answer) for n, _, answer in items]
    for n, question, answer in items:
        words = f"{question} {answer}".split()
        excerpts += [
            (n, " ".join(words[start : start + 13])) for start in range(len(words) - 12)
        ]
    texts = [
        f"{generate_text(rng, rng.randint(1, 99))} {excerpt} {generate_text(rng, 40)}"
        for _, excerpt in excerpts
    ]
    leaks_df = find_leaks(
        documents(*enumerate(texts)), table(BENCHMARK_ITEM_SCHEMA, *items)
    )
    expected = enumerate([n] for n, _ in excerpts)
    assert sorted_rows(leaks_df.select("doc_id", "leaks.item_id")) == sorted_rows(
        expected
    )


def test_sharding_does_not_change_scores(documents, table):
    # Synthetic benchmark items.
    rng = random.Random(22)
    items = [
        (n, generate_text(rng, rng.randint(30, 60)), generate_text(rng, 5))
        for n in range(6)
    ]
    input_df = documents(
        *((n, apply_random_edits(rng, question, 4)) for n, question, _ in items)
    )

    def compute_scores(shard_bytes):
        rows = find_leaks(
            input_df, table(BENCHMARK_ITEM_SCHEMA, *items), shard_bytes=shard_bytes
        ).collect()
        return {
            (doc_id, leak.item_id): leak.score
            for doc_id, leaks in rows
            for leak in leaks
        }

    unsharded_scores = compute_scores(1 << 20)
    assert len(unsharded_scores) == len(items) and min(unsharded_scores.values()) < 1
    assert compute_scores(400) == pytest.approx(unsharded_scores)


def test_extracts_last_sentence_or_line_as_answer(table):
    texts = ["One. Why two? Because. ", "Pick one\nB", "No end", None]
    benchmark_df = table("item_id int, text string", *enumerate(texts))
    assert sorted_rows(split_questions_and_answers(benchmark_df)) == [
        (0, "One. Why two? ", "Because. "),
        (1, "Pick one\n", "B"),
        (2, "No end", ""),
        (3, "", ""),
    ]


def test_handles_empty_inputs(documents, table):
    assert (
        find_leaks(
            documents(), table(BENCHMARK_ITEM_SCHEMA, (1, "a b c d e f g h", "i"))
        ).collect()
        == []
    )
    for items in ([], [(1, "too short", None)]):
        leaks_df = find_leaks(
            documents((1, "too short")), table(BENCHMARK_ITEM_SCHEMA, *items)
        )
        assert sorted_rows(leaks_df) == [(1, [])]
