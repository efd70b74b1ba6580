"""Parse numbers, timestamps, flags and statuses from raw strings.

Spark's casts accept more than the sales rules do (`2025-03`, ISO timestamps with a `T`, non-ASCII
digits) and are slow on invalid input, so strings are validated with a regex before casting.
Nothing here raises, whether or not the session runs in ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    try_to_timestamp,
    typeof,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column, zero_if_null
from tallymill.functions.text import SPACE

# Decimal sums are deterministic regardless of partitioning; double sums are not.
NUMBER_TYPE = "decimal(18,6)"

# String values that parse as true.
TRUE_TOKENS = ("1", "true", "yes", "y", "t")

# Status values that `normalize_status` maps to `paid` by default.
PAID_SYNONYMS = ("paid", "p", "ok", "yes")

_PLAIN_NUMBER = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,6})?\z"
_ANY_NUMBER = rf"\A{SPACE}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){SPACE}*+\z"

# `Y-M-D` or `Y-M-D H:M:S`, with or without zero padding.
_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"(?: (?:2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9])?\z"
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal to six places, rounding half away from zero; return null if invalid.

    Surrounding whitespace, a sign and an exponent are allowed. `NaN`, `inf`, a decimal comma and
    magnitudes of 10^12 or more are invalid.
    """
    text = as_column(text)
    numeric_text = regexp_extract(text, _ANY_NUMBER, 1)
    # Check the magnitude as a double first so the decimal cast never expands a huge exponent.
    magnitude = F.abs(numeric_text.try_cast("double"))
    return (
        when(text.rlike(_PLAIN_NUMBER), text.try_cast(NUMBER_TYPE))
        .when(numeric_text == "", None)
        .when(magnitude < 1e-7, 0)
        .when(magnitude < 1e13, numeric_text.try_cast(NUMBER_TYPE))
    )


def coerce_amount(text: ColumnOrName) -> Column:
    """Parse a price or an amount, defaulting to 0 if invalid."""
    return zero_if_null(parse_number(text))


def coerce_quantity(text: ColumnOrName) -> Column:
    """Parse a quantity and truncate it toward zero, defaulting to 0 if invalid."""
    return coerce_amount(text).cast("long")


def is_negative(text: ColumnOrName) -> Column:
    """Check whether text is a negative number, skipping parsing if it has no minus sign."""
    text = as_column(text)
    return when(text.contains("-"), coerce_amount(text) < 0).otherwise(False)


def parse_time(text: ColumnOrName, extra_formats: Sequence[str] = ()) -> Column:
    """Parse `Y-M-D H:M:S`, or `Y-M-D` as midnight; return null if invalid.

    The result has no time zone, so the session time zone cannot shift an order to another day.
    `extra_formats` are Spark datetime patterns to try as fallbacks.
    """
    return _parse_temporal(as_column(text), "timestamp_ntz", extra_formats)


def parse_date(text: ColumnOrName, extra_formats: Sequence[str] = ()) -> Column:
    """Parse the date from any string that `parse_time` accepts; return null if invalid."""
    return _parse_temporal(as_column(text), "date", extra_formats)


def _parse_temporal(
    text: Column, result_type: str, extra_formats: Sequence[str]
) -> Column:
    fallbacks = [
        try_to_timestamp(text, lit(pattern)).cast(result_type)
        for pattern in extra_formats
    ]
    return coalesce(when(text.rlike(_TIME), text.try_cast(result_type)), *fallbacks)


def parse_flag(value: ColumnOrName) -> Column:
    """Parse a boolean from a string, boolean or numeric column; the result is never null.

    A string is true if it matches one of `TRUE_TOKENS`, ignoring case and surrounding whitespace.
    A number is true if it is nonzero.
    """
    value = as_column(value)
    pattern = rf"(?i)\A{SPACE}*(?:{'|'.join(TRUE_TOKENS)}){SPACE}*\z"
    string_flag = when(typeof(value) == "string", value.cast("string").rlike(pattern))
    return coalesce(string_flag.otherwise(value.try_cast("boolean")), lit(False))


def is_paid(status: ColumnOrName) -> Column:
    """Check whether a status is `paid` (case-insensitive, not trimmed); null returns false."""
    status = as_column(status)
    return status.isNotNull() & ((status == "paid") | status.rlike(r"(?i)\Apaid\z"))


def normalize_status(
    status: ColumnOrName, synonyms: Sequence[str] = PAID_SYNONYMS
) -> Column:
    """Map `synonyms` (case-insensitive, not trimmed) to `paid` and everything else to `other`."""
    is_synonym = lower(status).isin([synonym.lower() for synonym in synonyms])
    return when(is_synonym, "paid").otherwise("other")
