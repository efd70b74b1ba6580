"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

The measures follow those of Rae et al., "Scaling Language Models" (2021), appendix A. A text is
measured where it lies, with no shuffle and no Python, in time n log n for n words.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallymill.llm.frames import let, empty_if_null
from tallymill.llm.words import WORD_PATTERN


class Rule(NamedTuple):
    """A text passes if its `measure` is from `least` to `most`, both included."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


# Each ratio with the counts above and below its line. It is 0 if there is nothing below.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_run_ratio": ("n_capital_runs", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(name for pair in RATIOS.values() for name in reversed(pair))
)

BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_ratio", most=0.5))
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", least=3, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.05),
    Rule("letterless_word_ratio", most=0.2),
    Rule("capital_run_ratio", most=0.5),
    Rule("dup_line_ratio", most=0.3),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Give every row its `doc_id` and the fields of `quality_verdict`.

    A null text is empty, and has all its measures at 0. Texts are measured whole, and a measure
    equal to its threshold passes. Rows with null or repeated ids are treated like any other.
    Other columns are ignored, and an empty table gives an empty result.
    """
    verdict = build_quality_verdict("text", rules, stop_words)
    return documents.select("doc_id", inline(array(verdict)))


def build_quality_verdict(
    text: Column | str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Compile rules into a struct of the `COUNTS`, the measures that `failed`, and `kept`."""
    unknown = sorted({rule.measure for rule in rules} - {*COUNTS, *RATIOS})
    if unknown:
        raise ValueError(
            f"Unknown measures {unknown}; choose from {[*COUNTS, *RATIOS]}."
        )

    def decide(counts: Column) -> Column:
        measures = {name: counts[name] for name in COUNTS} | {
            name: counts[above] / greatest(counts[below], lit(1))
            for name, (above, below) in RATIOS.items()
        }
        breaches = [
            when(~measures[measure].between(least, most), measure)
            for measure, least, most in rules
        ]
        failed = array_compact(array(*breaches).cast("array<string>"))
        return counts.withField("failed", failed).withField("kept", size(failed) == 0)

    text = empty_if_null(text)
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    return let(
        let(
            parts,
            lambda of: _compute_text_counts(text, of["words"], of["lines"], stop_words),
        ),
        decide,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def in_text(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    stops = sorted({form for word in stop_words for form in (word, word.capitalize())})
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": in_text("[#*$%&|<>]"),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stops))),
        "n_letterless_words": in_text(r"(?<!\S)[^\p{L}\s]++(?!\S)"),
        "n_capital_runs": in_text(r"\p{Lu}\p{Lu}+"),
        "n_repeat_words": _count_words_in_repeated_trigrams(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": lines_like(r"\A\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": lines_like(r"[.…](?<=\.\.\.|…)\s*+\z"),
    }
    return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words in 3-word windows that occur twice. Sorting makes equal ones neighbours."""

    def window(word: Column, place: Column) -> Column:
        # The last two windows are shorter than all others, so they equal none.
        joined = concat_ws(" ", word, get(words, place + 1), get(words, place + 2))
        return struct(joined.alias("words"), place.alias("place"))

    def covered(windows: Column) -> Column:
        def has_twin(own: Column, rank: Column) -> Column:
            before, after = (get(windows, rank + step)["words"] for step in (-1, 1))
            return (own["words"] == before) | (own["words"] == after)

        starts = F.filter(windows, has_twin)["place"]
        places = flatten(
            transform(starts, lambda start: array(start, start + 1, start + 2))
        )
        return size(array_distinct(places))

    return let(sort_array(transform(words, window)), covered)
