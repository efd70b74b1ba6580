"""Word counts over lines of text."""

import math
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    spark_partition_id,
    upper,
)

from tallymill.functions.text import ascii_words, raw_tokens, unicode_words
from tallymill.operators.sets import union_with_source_label
from tallymill.sources.records import from_records
from tallymill.storage import cached

# A frequent-items sketch with (this factor / epsilon) counters overcounts by < epsilon * total.
_COUNTERS_PER_ERROR = 3.5
# Pre-merge sketches in this many groups so that no single task merges every partition's sketch.
_MERGE_GROUPS = 256


class Words(StrEnum):
    """Tokenization mode.

    `ASCII`: lowercased runs of ASCII letters, digits and underscores; accented letters split words.
    `UNICODE`: lowercased runs of letters, marks, numbers and underscores in any script.
    `RAW`: whitespace-delimited tokens, without normalization.
    """

    ASCII = "ascii"
    UNICODE = "unicode"
    RAW = "raw"


_TOKENIZERS = {
    Words.ASCII: ascii_words,
    Words.UNICODE: unicode_words,
    Words.RAW: raw_tokens,
}


def split_words(lines: DataFrame, mode: Words, column: str = "value") -> DataFrame:
    """Tokenize `column` and return one row per `word` occurrence."""
    words = lines.select(explode(_TOKENIZERS[mode](column)).alias("word"))
    # Tokenize first, because lowercasing can turn a delimiter character into a letter.
    return words if mode == Words.RAW else words.select(lower("word").alias("word"))


def count_words(lines: DataFrame, mode: Words, column: str = "value") -> DataFrame:
    """Return the `count` of each `word`. Also supports streaming DataFrames."""
    return split_words(lines, mode, column).groupBy("word").count()


def top_words(lines: DataFrame, mode: Words, k: int = 20) -> DataFrame:
    """Return the top `k` words by descending count, breaking ties by ascending word."""
    return count_words(lines, mode).orderBy(desc("count"), "word").limit(k)


def compare_word_counts(lines: DataFrame) -> DataFrame:
    """Return words whose counts differ between ASCII and raw tokenization."""
    labeled_words = union_with_source_label(
        {mode: split_words(lines, mode) for mode in ("ascii", "raw")}, "kind"
    )
    is_raw = col("kind") == "raw"
    return (
        labeled_words.groupBy("word")
        .agg(
            count_if(~is_raw).alias("clean_count"), count_if(is_raw).alias("raw_count")
        )
        .filter("clean_count != raw_count")
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find words that make up at least `min_share` of the text, without shuffling the vocabulary.

    Each partition is reduced to a fixed-size sketch. There are no false negatives, no word with a
    share below `0.75 * min_share` is returned, and the estimation error is at most `min_share / 4`
    of the total word count.
    """
    num_counters = math.ceil(_COUNTERS_PER_ERROR / (min_share / 4))
    max_results = math.ceil(2 / min_share)
    sketches = (
        split_words(lines, Words.ASCII)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Group by a constant so that input with no words yields no rows instead of an invalid sketch.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    return merged.select(
        estimates.alias("word", "estimated_count"), "total_words"
    ).filter(col("estimated_count") / col("total_words") >= min_share)


def preview_uppercase(lines: DataFrame, first: int = 5) -> DataFrame:
    """Return up to `first` uppercased lines in `line_id` order, each with the total `line_count`.

    The count and the preview share one cached DataFrame, which is unpersisted afterwards.
    """
    with cached(lines.select("line_id", upper("value").alias("value"))) as uppercased:
        line_count = lit(uppercased.count()).cast("long")
        preview_rows = uppercased.orderBy("line_id").take(first)
    return from_records(lines.sparkSession, preview_rows, uppercased.schema).withColumn(
        "line_count", line_count
    )
