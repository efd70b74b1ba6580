"""Tests for source mixing and sampling against hand-calculated targets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array

from tallymill.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    edge_case_rows,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def make_ten_word_documents(counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)]


def collect_totals_by_source(plan_df):
    totals_df = plan_df.groupBy("row.source", "source_size", "target").agg(
        F.sum(col("size") * col("copies")).alias("taken"),
        sort_array(collect_set("copies")).alias("copies"),
    )
    return {row.source: row for row in totals_df.collect()}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(
    table, as_if_large
):
    sources = [None, "b", "é", "B", "", "null", "b", "🙂", "\ufffd"]
    weights_df = assign_round_robin_weights(table("source string", *sources), (1, 2, 3))
    expected = {"": 1, "B": 2, "b": 3, "null": 1, "é": 2, "\ufffd": 3, "🙂": 1, None: 2}
    assert dict(weights_df.collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(table, as_if_large):
    input_df = table(
        DOCUMENT_SCHEMA,
        *make_ten_word_documents({"a": 4000, "b": 600, "c": 100, None: 1300}),
    )
    totals = collect_totals_by_source(
        plan_mix(input_df, assign_round_robin_weights(input_df, (1, 2, 3)))
    )
    # With a 60,000-word budget, c is capped immediately and b only after c's excess is
    # redistributed. Sources a and null split the remainder.
    targets = {source: row.target for source, row in totals.items()}
    assert targets == {"a": 19_500, "b": 18_000, "c": 3_000, None: 19_500}
    assert [totals[source].copies for source in ("a", "b", "c", None)] == [
        [0, 1],
        [3],
        [3],
        [1, 2],
    ]
    assert {source: row.taken for source, row in totals.items()} == pytest.approx(
        targets, rel=0.01
    )


def test_budget_and_missing_weights(table):
    input_df = table(
        DOCUMENT_SCHEMA,
        *make_ten_word_documents(dict.fromkeys("abcd", 10)),
        (99, "", "e"),
    )
    weights_df = table(
        WEIGHT_SCHEMA,
        ("a", 1.0),
        ("a", 3.0),
        ("b", 1.0),
        ("c", None),
        ("e", 5.0),
        ("f", 9.0),
    )
    for budget, expected in [(0.5, [150, 50, 0, 0, 0]), (10, [300, 300, 0, 0, 0])]:
        totals = collect_totals_by_source(plan_mix(input_df, weights_df, budget=budget))
        assert [totals[source].target for source in "abcde"] == expected


def test_row_copies_match_plan_regardless_of_partitioning(table):
    rows = make_ten_word_documents({"a": 300, "b": 20}) + [
        (*row, None) for row in edge_case_rows()
    ]
    input_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows))
    weights_df = assign_round_robin_weights(input_df, (1, 2, 3))
    plan = plan_mix(input_df, weights_df).collect()
    assert all(entry.size == len(split_words(entry.row.text)) for entry in plan)
    assert len(plan) == len(rows)

    mixed_df = mix_sources(input_df.repartition(5), weights_df)
    assert mixed_df.columns == input_df.columns
    assert sorted_rows(mixed_df) == sorted_rows(
        entry.row for entry in plan for _ in range(entry.copies)
    )
    assert sorted_rows(mix_sources(input_df, weights_df, seeds=[99])) != sorted_rows(
        mixed_df
    )


def test_empty_input_returns_no_rows(table):
    empty_df = table(DOCUMENT_SCHEMA)
    assert (
        mix_sources(empty_df, assign_round_robin_weights(empty_df, (1, 2, 3))).collect()
        == []
    )
