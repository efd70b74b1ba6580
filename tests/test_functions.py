"""Value-level tests for coercion, formatting and text functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymill import schemas
from tallymill.functions import coercion, text
from tallymill.functions.columns import fingerprint
from tallymill.session import changed_settings


@pytest.fixture
def check(table):
    def assert_outputs(column_fn, expected, value_type="string"):
        df = table(f"value {value_type}", *expected)
        assert dict(df.select("value", column_fn("value")).collect()) == expected

    return assert_outputs


def test_parses_all_supported_number_formats(check):
    expected = {
        "3": "3",
        "-.5": "-0.5",
        "+5.": "5",
        "1.2e+01": "12",
        "\xa0 7\t": "7",
        "0000000000000012.5": "12.5",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "999999999999.999999": "999999999999.999999",
        "1e-999999999": "0",
        "0e999999999999": "0",
    }
    check(
        coercion.parse_number, {raw: Decimal(value) for raw, value in expected.items()}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_numbers_parse_to_null_and_coerce_to_zero(spark, check, ansi):
    malformed = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1,5",
        "1 000",
        "1e",
        "2d",
        "\u0663",
        "\u22121",
    ]
    out_of_range = ["1e12", "999999999999.9999995", "1e999999999"]
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(coercion.parse_number, dict.fromkeys(malformed + out_of_range))
        check(coercion.coerce_amount, dict.fromkeys(malformed + out_of_range, 0))


def test_quantities_are_truncated_toward_zero(check):
    check(
        coercion.coerce_quantity,
        {"2.5": 2, "-1.75": -1, "2.9999999": 3, "n/a": 0, None: 0},
    )


def test_only_valid_numbers_below_zero_are_negative(check):
    negative = dict.fromkeys(["-1", " -0.01 ", "-0.0000005"], True)
    not_negative = dict.fromkeys(
        ["-0.00", "-0.0000004", "-inf", "1e-2", "-1,5", "4", None], False
    )
    check(coercion.is_negative, negative | not_negative)


def test_parses_timestamps_with_and_without_zero_padding(check):
    check(
        coercion.parse_time,
        {
            "2025-03-01 10:02:03": datetime(2025, 3, 1, 10, 2, 3),
            "2025-3-1 7:5:9": datetime(2025, 3, 1, 7, 5, 9),
            "2024-02-29": datetime(2024, 2, 29),
        },
    )


def test_invalid_timestamps_parse_to_null(check):
    malformed = [
        "2025-03",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00",
        " 2025-03-01",
        "2025-03-01\n",
    ]
    out_of_range = [
        "2025-02-30",
        "2025-13-01",
        "0000-01-01",
        "2025-03-01 24:00:00",
        "2025-3-1 1:1:60",
    ]
    for parse in (coercion.parse_time, coercion.parse_date):
        check(parse, dict.fromkeys([*malformed, *out_of_range, "", None]))


def test_parse_date_accepts_additional_formats(check):
    check(
        lambda column: coercion.parse_date(column, ["dd/MM/yyyy"]),
        {"02/03/2025": date(2025, 3, 2), "2025-03-04": date(2025, 3, 4), "soon": None},
    )


def test_parse_time_ignores_session_time_zone(spark, check):
    dst_gap_timestamp = "2025-03-30 02:30:00"
    with changed_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        check(coercion.parse_time, {dst_gap_timestamp: datetime(2025, 3, 30, 2, 30)})


def test_parses_flags_from_strings_numbers_and_booleans(check):
    true_cases = dict.fromkeys(["1", " Yes ", "T", "y", "TRUE\t", "\u2003true"], True)
    false_cases = dict.fromkeys(
        ["2", "1.0", "oui", "ye\u017f", "t rue", "", None], False
    )
    check(coercion.parse_flag, true_cases | false_cases)
    check(
        coercion.parse_flag, {2.0: True, -0.5: True, 0.0: False, None: False}, "double"
    )
    check(coercion.parse_flag, {True: True, False: False, None: False}, "boolean")


def test_is_paid_ignores_case_but_not_whitespace(check):
    unpaid = dict.fromkeys([" paid", "paid\n", "unpaid", "ok", None], False)
    check(coercion.is_paid, {"paid": True, "PAID": True, **unpaid})


def test_status_synonyms(check):
    check(
        coercion.normalize_status,
        {"OK": "paid", "paid": "paid", " ok": "other", None: "other"},
    )
    check(
        lambda c: coercion.normalize_status(c, ["Pay\xe9"]),
        {"PAY\xc9": "paid", "ok": "other"},
    )


def test_trimming_and_unicode_normalization(check):
    check(
        text.trimmed,
        {"\xa0\ta  b\u3000\n": "a  b", "\x1fa": "\x1fa", "  ": "", None: None},
    )
    check(text.composed, {"Se\u0300te": "S\xe8te", "\ufb01": "\ufb01", None: None})


def test_tokenizers(check):
    line = "L'\xe9t\xe9,\xa0a_1\x1fb"
    check(text.ascii_words, {line: ["L", "t", "a_1", "b"], "": []})
    check(text.unicode_words, {line: ["L", "\xe9t\xe9", "a_1", "b"]})
    check(text.raw_tokens, {line: ["L'\xe9t\xe9,", "a_1", "b"]})


def test_fingerprint_distinguishes_null_and_empty_values(table):
    arrays = [
        None,
        [],
        [None],
        [(None, None, None)],
        [("", None, None)],
        [(None, "", None)],
    ]
    df = table(
        f"items array<{schemas.ITEM.simpleString()}>",
        *[(items,) for items in arrays * 2],
    )
    assert df.select(fingerprint("items")).distinct().count() == len(arrays)
