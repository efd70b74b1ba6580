"""Resample sources to target weights using only built-in Spark functions.

Each source's sampling rate is its target size divided by its total size. A document is emitted
floor(rate) times, plus once more if its hash falls below the fractional part of the rate. Sources
are never collected on one node, so there can be as many sources as documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallymill.functions.columns import zero_if_null
from tallymill.llm.frames import empty_if_null, stored
from tallymill.llm.words import WORD_PATTERN
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import with_row_number
from tallymill.storage import release_materialized

_DRAW_BITS = 53


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return sources.select("source", weights[weight_index].alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: float = 3,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Return each input `row` with its `size` in words, `source_size`, `target` and `copies`.

    Allocates `budget` times the total word count across sources in proportion to `weights`
    (`source`, `weight`). Each target is capped at `max_repeats` times the source's size, and the
    excess is redistributed to the other sources by weight. A few long documents can push a small
    source far from its target, so each source uses the seed in `seeds` that minimizes its error.

    Null is treated as a regular source. A source without a positive weight gets no copies, and
    one with multiple weights uses the maximum. A null or blank text has size 0, and a source with
    no words gets no copies. The random draw depends only on the seed, `doc_id` and full text, so
    reruns are deterministic and duplicate rows get the same copy count. Empty input returns an
    empty result.
    """
    rows = documents.select(
        struct("*").alias("row"),
        _source_key().alias("key"),
        regexp_count(empty_if_null("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        xxhash64("doc_id", "text").alias("hash"),
    )
    sizes = stored(rows.drop("row"))
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = stored(
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    cap = col("source_size") * float(max_repeats)
    target = least(cap, col("weight") * _solve_words_per_weight(sources, cap, budget))
    rate = least(zero_if_null(try_divide(target, "source_size")), lit(max_repeats))
    rates = sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )
    seeded_rates = stored(_with_best_seed(sizes, rates, seeds))
    release_materialized(sizes, sources)
    return lookup_join(rows, seeded_rates, "key").select(
        "row",
        "size",
        "source_size",
        "target",
        _sample_copy_count(col("seed")).alias("copies"),
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **plan_options) -> DataFrame:
    """Replicate each row by its copy count from `plan_mix`, preserving all columns."""
    plan = plan_mix(documents, weights, **plan_options)
    repeats = array_repeat(lit(0), col("copies").cast("int"))
    return plan.select("row", explode(repeats)).select("row.*")


def _source_key() -> Column:
    """Build a non-null join key from `source`, so an equi-join also matches null sources."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("null"))


def _sample_copy_count(seed: Column) -> Column:
    """Return floor(rate), plus one with probability equal to the rate's fractional part."""
    random_bits = shiftrightunsigned(
        xxhash64("hash", seed.cast("long")), 64 - _DRAW_BITS
    )
    return floor("rate") + (random_bits < col("rate") % 1 * 2**_DRAW_BITS).cast("long")


def _with_best_seed(
    sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def evaluate_seed(seed: Column) -> Column:
        sampled_words = F.sum(col("size") * _sample_copy_count(seed))
        return struct(
            F.abs(sampled_words - col("target")).alias("miss"), seed.alias("seed")
        )

    best_trial = array_min(array(*(evaluate_seed(lit(seed)) for seed in seeds)))
    sizes_with_rates = lookup_join(sizes, rates, "key")
    return sizes_with_rates.groupBy(rates.columns).agg(best_trial["seed"].alias("seed"))


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the number of words to allocate per unit of weight.

    Redistributes the excess from capped sources until no further source reaches its cap.
    """
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (col("weight") > 0) & (col("weight") * words_per_weight < cap)
        total_words, capped_words, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            zero_if_null(F.sum(when(~is_uncapped & (col("weight") > 0), cap))),
            F.sum(when(is_uncapped, col("weight"))),
            count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped
