"""Trimming, normalizing and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    java_method,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column

# Any Unicode whitespace. Spark's built-in `trim` removes only U+0020.
SPACE = r"\p{IsWhite_Space}"

_ASCII_WORD = "[A-Za-z0-9_]+"
_UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+"
# The information separators U+001C to U+001F delimit tokens just as whitespace does.
_RAW_TOKEN = rf"[^{SPACE}\x1C-\x1F]+"


def trimmed(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is empty or only whitespace; return null for null input."""
    return as_column(text).rlike(rf"\A{SPACE}*+\z")


def composed(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC; return null for null input.

    Spark has no built-in function for this, so call the ICU library bundled with Spark.
    """
    normalizer = lit("com.ibm.icu.text.Normalizer")
    compatibility_form = lit(False)
    normalized = java_method(normalizer, lit("compose"), text, compatibility_form)
    return when(isnotnull(text), normalized)


def ascii_words(text: ColumnOrName) -> Column:
    """Extract tokens of ASCII letters, digits and underscores; accented letters are delimiters."""
    return regexp_extract_all(text, lit(_ASCII_WORD), 0)


def unicode_words(text: ColumnOrName) -> Column:
    """Extract tokens of Unicode letters, marks, numbers and underscores, preserving accents."""
    return regexp_extract_all(text, lit(_UNICODE_WORD), 0)


def raw_tokens(text: ColumnOrName) -> Column:
    """Extract whitespace-delimited tokens, preserving punctuation."""
    return regexp_extract_all(text, lit(_RAW_TOKEN), 0)
