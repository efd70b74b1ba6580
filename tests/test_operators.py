"""Tests for generic DataFrame operators against plain Python reference results."""

import random
from itertools import accumulate
from statistics import median_low

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import desc

from tallymill.errors import MissingFieldError
from tallymill.operators.dedup import keep_first_with_count, keep_first
from tallymill.operators.grouping import collect_sorted_values, positive_median
from tallymill.operators.ranking import (
    top_k_per_group,
    with_row_number,
    with_running_total,
)
from tallymill.operators.reshape import repeat_rows, require_columns
from tallymill.operators.rules import apply_rule, run_rule_chain
from tallymill.operators.sets import union_with_source_label, intersect_by_name
from tests.support import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

NAN = float("nan")


@pytest.fixture
def copies(table):
    rows = [
        ("a", None, 1),
        ("a", "x", 3),
        ("a", "x", 2),
        (None, "z", 4),
        (None, "y", 5),
    ]
    return table("key string, time string, serial int", *rows, ("b", None, 6))


@pytest.fixture
def scores():
    rng = random.Random(1)
    return [(serial, rng.choice([0, 0, rng.randint(-50, 50)])) for serial in range(500)]


def test_keep_first_sorts_nulls_last_and_groups_null_keys(copies):
    expected = [("a", "x", 2), (None, "y", 5), ("b", None, 6)]
    assert_rows(keep_first(copies, ["key"], ["time", "serial"]), expected)
    assert_rows(
        keep_first(copies, ["key"], ["time"], ties=True), [*expected, ("a", "x", 3)]
    )


def test_keep_first_with_count(copies):
    assert_rows(
        keep_first_with_count(copies, ["key"], ["time", "serial"], "copies"),
        [("a", "x", 2, 3), (None, "y", 5, 2), ("b", None, 6, 1)],
    )


def test_top_k_per_group(copies):
    top_df = top_k_per_group(copies, ["key"], [desc("serial")], 2).select(
        "serial", "place"
    )
    assert_rows(top_df, [(3, 1), (2, 2), (5, 1), (4, 2), (6, 1)])


def test_row_numbers_span_range_partitions_and_output_is_sorted(table, scores):
    ranked_df = with_row_number(
        table("serial int, score int", *scores), [desc("score"), "serial"]
    )
    sorted_rows = sorted(scores, key=lambda row: (-row[1], row[0]))
    assert collect_rows(ranked_df) == [
        (*row, rank) for rank, row in enumerate(sorted_rows, start=1)
    ]


def test_running_total_spans_range_partitions(table, scores):
    totals = with_running_total(
        table("serial int, score int", *scores), ["serial"], "score"
    )
    cumulative = list(accumulate(score for _, score in scores))
    assert_rows(
        totals,
        [(n, score, n + 1, cumulative[n], cumulative[-1]) for n, score in scores],
    )


def test_running_total_handles_empty_input(table):
    assert with_running_total(table("score int"), ["score"], "score").isEmpty()


def test_median_is_exact_within_and_across_buckets(table):
    rng = random.Random(2)
    groups = {
        "wide": [rng.lognormvariate(0, 3) for _ in range(400)],
        "one band": [100 + rng.random() / 100 for _ in range(301)],
        "repeats": [1.0, 1.0, 2.0, 2.0],
        "single": [7.0],
    }
    ignored = [
        ("single", -1.0),
        ("single", None),
        ("none above zero", 0.0),
        (None, 3.0),
    ]
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = positive_median(
        table("key string, x double", *rows, *ignored), "key", "x", "median"
    )
    assert dict(medians.collect()) == {
        key: median_low(values) for key, values in groups.items()
    }


def test_collect_sorted_values_preserves_duplicates(table):
    df = table("key string, x int", ("a", 2), ("a", 1), ("a", 2), (None, 5))
    assert_rows(
        collect_sorted_values(df, ["key"], "x", "xs"), [("a", [1, 2, 2]), (None, [5])]
    )


def test_union_matches_columns_by_name(table):
    tables = {
        "old": table("a int, b string", (1, "x")),
        "new": table("c int, a double", (3, 2.5)),
    }
    assert_rows(
        union_with_source_label(tables),
        [("old", 1.0, "x", None), ("new", 2.5, None, 3)],
    )


def test_intersect_matches_null_nan_and_signed_zeros(table):
    left = table("x double", None, NAN, 0.0, 1.0, 1.0, 2.0)
    right = table(
        "extra int, x double", *[(9, x) for x in (None, NAN, -0.0, 1.0, 1.0, 3.0)]
    )
    assert_rows(intersect_by_name(left, right), [(None,), (NAN,), (0.0,), (1.0,)])


def test_require_columns_rejects_missing_and_all_null_columns(table):
    require_columns(table("a int, b int", (1, None), (None, 2)), ["a", "b"])
    require_columns(table("a int, b int"), ["a", "b"])
    for invalid_df in (table("a int", 1), table("a int, b int", (1, None))):
        with pytest.raises(MissingFieldError, match="throughout: b"):
            require_columns(invalid_df, ["a", "b"])


def test_rule_receives_null_and_may_change_the_type(table):
    words = table("word string", "abc", None)
    word_lengths = apply_rule(
        words, "word", lambda word: len(word or ""), "int", into="size"
    )
    assert_rows(word_lengths, [("abc", 3), (None, 0)])


def test_error_in_a_rule_fails_the_job(table):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        apply_rule(table("n int", 0), "n", lambda n: 1 // n, "int").collect()


def test_rule_chain_accepts_arbitrary_callables(table):
    elements = run_rule_chain(
        table("csv string", "ab,,cd", "ae"),
        "csv",
        expand=lambda line: line.split(","),
        transform=str.upper,
        keep=bool,
        key=lambda word: word[0],
        value_type="string",
        key_type="string",
    )
    assert_rows(elements, [("A", "AB"), ("C", "CD"), ("A", "AE")])


def test_repeat_rows_handles_counts_of_any_size(table):
    counts = {"once": 1, "thrice": 3, "block": 65_536, "blocks": 131_073}
    df = table(
        "name string, times long", *counts.items(), ("a", 0), ("b", -2), ("c", None)
    )
    repeated = repeat_rows(df, "times")
    assert repeated.columns == ["name"]
    assert dict(repeated.groupBy("name").count().collect()) == counts
