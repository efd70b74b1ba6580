"""Tests for the quality rules against reference counts computed in pure Python."""

import random
from collections import Counter

import pytest

from tallymill.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
    }


def test_counts_match_python_reference(documents):
    rng = random.Random(9)
    fragments = ["a ", "b ", "a\n", "\n", " ", "\r\n", "é", "#", "1", "🙂", " ", "\x0b"]
    texts = [
        "".join(rng.choices(fragments, [9, 9, *[1] * 10], k=length))
        for length in range(300)
    ]
    rows = [*enumerate(["a a a", "a a a a", "a b c a b c", *texts]), *edge_case_rows()]
    result_df = apply_quality_rules(with_conflicting_columns(documents(*rows)))
    expected = [
        (doc_id, *compute_expected_counts(text).values()) for doc_id, text in rows
    ]
    assert sorted_rows(
        result_df.select("doc_id", *compute_expected_counts(""))
    ) == sorted_rows(expected)


def test_each_quality_defect_fails_only_the_matching_rule(documents):
    rng = random.Random(10)
    words = generate_text(rng, 200).split()
    lines = [" ".join(words[i : i + 20]) for i in range(0, 200, 20)]
    texts_by_rule = {
        "": "\n".join(lines),
        "n_words": " ".join(words[:49]),
        "repeat_word_ratio": " ".join(words[:60] * 2),
        "mean_word_length": " ".join([*words, "x" * 3_000]),
        "symbol_ratio": " ".join([*words, "a" + "#" * 30]),
        "stop_word_ratio": " ".join(word + "x" for word in words),
        "letterless_word_ratio": " ".join([*words, *map(str, range(100, 200))]),
        "capital_run_ratio": " ".join(
            word.upper() if len(word) > 3 else word for word in words
        ),
        "dup_line_ratio": "\nMore\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    result = (
        apply_quality_rules(documents(*enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.failed) for row in result] == list(texts_by_rule)
    assert [row.kept for row in result] == [
        not rule_name for rule_name in texts_by_rule
    ]


def test_rule_threshold_is_inclusive(documents):
    input_df = documents((1, "a b# c d"), (2, "a b# c"), (3, None))
    result_df = apply_quality_rules(input_df, [Rule("symbol_ratio", most=0.25)]).select(
        "doc_id", "kept"
    )
    assert dict(result_df.collect()) == {1: True, 2: False, 3: True}


def test_rejects_unknown_metric(documents):
    with pytest.raises(ValueError, match="charm"):
        apply_quality_rules(documents(), [Rule("charm", least=1)])


def test_empty_input_returns_no_rows(documents):
    assert apply_quality_rules(documents()).collect() == []
