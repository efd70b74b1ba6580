"""Tests for schema and row comparison between two DataFrames."""

import pytest

from tallymill.errors import SettingsError
from tallymill.operators.compare import (
    Tolerance,
    summarize_comparison,
    compare_rows,
    compare_schemas,
)
from tests.support import assert_rows

NAN, INFINITY = float("nan"), float("inf")


def test_schema_differences(table):
    left = table("id int, City string, price double, note string")
    right = table("id int, note string, price float, city string")
    assert_rows(
        compare_schemas(left, right),
        [
            ("id", 1, 1, "int", "int", "same"),
            ("City", 2, None, "string", None, "only_left"),
            ("price", 3, 3, "double", "float", "type"),
            ("note", 4, 2, "string", "string", "order"),
            ("city", None, 4, None, "string", "only_right"),
        ],
    )


def test_tolerance_applies_only_to_finite_numbers(table):
    matching = [
        (1e6, 1e6 + 0.9),
        (0.0, 1e-9),
        (NAN, NAN),
        (INFINITY, INFINITY),
        (None, None),
    ]
    differing = [
        (1e6, 1e6 + 2),
        (0.0, 1e-8),
        (NAN, 1.0),
        (INFINITY, 1e308),
        (None, 0.0),
    ]
    pairs = list(enumerate([*differing, (INFINITY, -INFINITY), *matching]))
    left, right = (
        table("id int, x double", *[(n, p[side]) for n, p in pairs]) for side in (0, 1)
    )
    assert_rows(
        compare_rows(left, right, ["id"]).select("id"), [(n,) for n in range(6)]
    )


def test_large_integers_compare_exactly_with_zero_tolerance(table):
    left, right = (table("id int, x bigint", (1, 2**60 + offset)) for offset in (0, 1))
    assert compare_rows(left, right, ["id"], Tolerance(0, 0)).count() == 1


def test_supports_null_duplicate_and_composite_keys_and_special_column_names(table):
    schema = "day int, `shop.id` string, `a name` string"
    left = table(schema, (1, None, "x"), (1, "a", "x"), (2, "a", "x"))
    right = table(schema, (1, None, "X"), (1, "a", "x"), (1, "a", "y"), (3, "a", "x"))
    assert_rows(
        compare_rows(left, right, ["day", "shop.id"]),
        [
            (1, None, "a name", "value", 1, 1, "x", "X"),
            (1, "a", None, "repeated_key", 1, 2, None, None),
            (2, "a", None, "only_left", 1, 0, None, None),
            (3, "a", None, "only_right", 0, 1, None, None),
        ],
    )


@pytest.mark.parametrize("key", ["left", "right", "differing", "key", "key_0"])
def test_key_names_do_not_collide_with_internal_columns(table, key):
    left, right = (
        table(f"`{key}` string, issue int", ("k", value)) for value in (1, 2)
    )
    assert_rows(
        compare_rows(left, right, [key]), [("k", "issue", "value", 1, 1, "1", "2")]
    )


def test_rejects_key_that_collides_with_output_column(table):
    with pytest.raises(SettingsError, match="Issue"):
        compare_rows(table("Issue int"), table("Issue int"), ["Issue"])


def test_equal_tables_pass(table):
    keys_only = table("id int", 1, 2)
    summary = summarize_comparison(
        keys_only, keys_only, compare_rows(keys_only, keys_only, ["id"])
    )
    assert (summary.passed, summary.left_rows, summary.right_rows) == (True, 2, 2)


def test_summary_reports_every_issue_type(table):
    left = table("id int, x int", (1, 1), (2, 2))
    right = table("id int, x double", (1, 1.5))
    summary = summarize_comparison(left, right, compare_rows(left, right, ["id"]))
    assert summary.issues == {
        "value": 1,
        "only_left": 1,
        "row_count": 1,
        "column_type": 1,
    }
    assert str(summary).startswith("FAIL")
