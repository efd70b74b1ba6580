"""Exact substring deduplication using prefix-partitioned suffix trees.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011), applied to the sparse suffixes of `suffix_trees`.

1. Count the short prefixes of all suffixes. A suffix with a unique prefix cannot have a duplicate,
   so its words are never shuffled.
2. Extend skewed prefixes until each has few enough suffixes. Identical suffixes found along the
   way are merged, since they are already known to be duplicates.
3. Bucket the prefixes into groups that fit in memory, and build the subtrees of each group.
4. Merge the duplicate spans into maximal spans and remove them from the texts.

Hashes are only used to partition suffixes. Windows are compared on their actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftleft,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tallymill.llm.arrays import (
    contains,
    distinct,
    to_list_column,
    flatten_list_column,
    split_batches,
)
from tallymill.llm.frames import select_id_and_text, limit_arrow_batches, stored
from tallymill.llm.suffix_trees import choose_anchors, find_repeats_in_group
from tallymill.llm.words import WORD_PATTERN, Words
from tallymill.operators.joins import lookup_join
from tallymill.operators.sets import union_by_name
from tallymill.storage import release_materialized

# Composite join key that distinguishes rows even if their ids are null or duplicated.
_ROW_KEY = ["doc_key", "text_hash"]
_LEAF_SCHEMA = (
    "doc_key long, text_hash long, prefix long, words string, anchor long, last_window long, "
    "starts array<long>"
)
_PASSAGE_SCHEMA = "doc_key long, text_hash long, starts array<long>, length long"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)
_LEAVES_PER_BATCH = 20_000
_SPLIT_WAYS = 5
# Each group gets its own task, up to this many per shuffle partition. Beyond that, groups share tasks.
_TASKS_PER_PARTITION = 64


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window: int = 50,
    prefix_suffixes: int = 1_000,
    group_suffixes: int = 20_000,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first, and repeats within a document count. For each
    row, returns `doc_id`, the remaining `text`, `n_words`, `n_removed` and the maximal `removed`
    spans as zero-based, end-exclusive word indices. Words are removed with their trailing whitespace.

    Null text is treated as empty, and text shorter than a window is unchanged. Every row is a
    separate document regardless of its id, so duplicate rows count as repeats of each other. Other
    columns are ignored, and empty input produces an empty result.

    A prefix is extended while it has more than `prefix_suffixes` suffixes, and a task builds trees
    from about `group_suffixes` suffixes at a time. Neither setting affects the result.
    """
    if window < 1 or prefix_suffixes < 1:
        raise ValueError(
            "A window needs at least one word, and a prefix at least one suffix."
        )
    limit_arrow_batches(documents.sparkSession)
    prefix_words = ceil(window / 4)
    texts = select_id_and_text(documents).withColumns(
        {"doc_key": coalesce("doc_id", lit(0)), "text_hash": xxhash64("text")}
    )
    shared_prefixes = _find_shared_prefixes(texts, window, prefix_words)
    build_leaves = partial(_build_leaves, window, prefix_words)
    leaves = stored(
        texts.join(shared_prefixes, _ROW_KEY).mapInArrow(build_leaves, _LEAF_SCHEMA)
    )
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(ceil(leaves.count() / group_suffixes), n_partitions)
    balanced_leaves, duplicate_leaves, intermediates = _split_skewed_prefixes(
        leaves, window, prefix_words, prefix_suffixes
    )

    def find_repeats(group: pa.Table) -> pa.Table:
        return find_repeats_in_group(group, window)

    subtree_passages = (
        balanced_leaves.withColumn("group", pmod(F.hash("prefix"), lit(n_groups)))
        .drop("prefix")
        .repartitionById(min(n_groups, _TASKS_PER_PARTITION * n_partitions), "group")
        .groupBy("group")
        .applyInArrow(find_repeats, _PASSAGE_SCHEMA)
    )
    duplicate_leaf_passages = duplicate_leaves.select(
        *_ROW_KEY, "starts", col("last_window") + window
    )
    spans = stored(
        _collect_spans_by_row(subtree_passages.union(duplicate_leaf_passages))
    )
    release_materialized(shared_prefixes, leaves, *intermediates)
    return texts.join(spans, _ROW_KEY, "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_shared_prefixes(
    texts: DataFrame, window: int, prefix_words: int
) -> DataFrame:
    """Return each row's `prefixes` that are shared by more than one suffix in the corpus."""
    all_prefixes = stored(
        texts.mapInArrow(
            partial(_extract_prefixes, window, prefix_words),
            "doc_key long, text_hash long, prefixes array<long>",
        )
    )
    suffixes = all_prefixes.select(*_ROW_KEY, explode("prefixes").alias("prefix"))
    duplicate_prefixes = (
        suffixes.groupBy("prefix").count().filter("count > 1").select("prefix")
    )
    shared_prefixes = stored(
        lookup_join(suffixes, duplicate_prefixes, "prefix", "left_semi")
        .groupBy(_ROW_KEY)
        .agg(collect_set("prefix").alias("prefixes"))
    )
    release_materialized(all_prefixes)
    return shared_prefixes


def _extract_prefixes(
    window: int, prefix_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        anchors = choose_anchors(words, window, prefix_words)
        counts = np.diff(np.searchsorted(anchors.first_window, words.bounds))
        yield batch.select(_ROW_KEY).append_column(
            "prefixes", to_list_column(anchors.prefix, counts)
        )


def _build_leaves(
    window: int, prefix_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the words around each suffix with a shared prefix, merging duplicates within a row."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        anchors = choose_anchors(words, window, prefix_words)
        shared_prefixes, _ = flatten_list_column(batch["prefixes"])
        candidates = np.flatnonzero(contains(distinct(shared_prefixes), anchors.prefix))
        for offset in range(0, len(candidates), _LEAVES_PER_BATCH):
            chunk = candidates[offset : offset + _LEAVES_PER_BATCH]
            position, prefix, first_window, last_window = (
                column[chunk] for column in anchors
            )
            rows = np.searchsorted(words.bounds, first_window, "right") - 1
            leaf_columns = {name: batch[name].take(rows) for name in _ROW_KEY} | {
                "prefix": prefix,
                "words": pa.array(
                    words.cut(first_window, last_window + window - 1)
                ).view(pa.string()),
                "anchor": position - first_window,
                "last_window": last_window - first_window,
            }
            table = pa.table(
                leaf_columns | {"start": first_window - words.bounds[rows]}
            )
            merged = table.group_by(list(leaf_columns), use_threads=False).aggregate(
                [("start", "list")]
            )
            merged = merged.select([*leaf_columns, "start_list"]).rename_columns(
                [*leaf_columns, "starts"]
            )
            yield from merged.to_batches()


def _split_skewed_prefixes(
    leaves: DataFrame, window: int, prefix_words: int, max_suffixes: int
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Extend skewed prefixes until none has more than `max_suffixes` suffixes.

    Returns the leaves whose prefixes are within the limit, the leaves found to be exact duplicates,
    and the materialized intermediate DataFrames that both depend on.
    """
    balanced_parts = []
    duplicate_parts = [leaves.limit(0)]
    intermediates = []
    windows_per_leaf = window - prefix_words + 1
    while True:
        skewed_prefixes = stored(
            leaves.groupBy("prefix").count().filter(col("count") > max_suffixes)
        )
        intermediates.append(skewed_prefixes)
        if skewed_prefixes.isEmpty():
            return (
                union_by_name(*balanced_parts, leaves),
                union_by_name(*duplicate_parts),
                intermediates,
            )
        balanced_parts.append(
            lookup_join(leaves, skewed_prefixes, "prefix", "left_anti")
        )
        skewed_leaves = stored(
            lookup_join(leaves, skewed_prefixes, "prefix", "left_semi")
        )
        distinct_leaves = stored(
            skewed_leaves.groupBy("prefix", "words", "anchor", "last_window").agg(
                count("*").alias("count"),
                F.min(struct(*_ROW_KEY, "starts")).alias("one"),
            )
        )
        duplicate_passages = distinct_leaves.filter("count > 1").select("words")
        duplicate_parts.append(
            lookup_join(skewed_leaves, duplicate_passages, "words", "left_semi")
        )
        windows_per_leaf = max(windows_per_leaf // _SPLIT_WAYS, 1)
        leaves = stored(
            _extend_prefixes(
                distinct_leaves.select("*", "one.*"), window, windows_per_leaf
            )
        )
        intermediates += [skewed_leaves, distinct_leaves, leaves]


def _extend_prefixes(
    leaves: DataFrame, window: int, windows_per_leaf: int
) -> DataFrame:
    """Reassign each leaf's windows, in chunks of `windows_per_leaf`, to suffixes that start earlier.

    A prefix must fit inside every window of its leaf, so fewer windows allow a longer prefix.
    Identical windows have the same offset from their anchor, so they still share a prefix.
    """

    def slice_words(start: Column, length: Column) -> Column:
        return array_join(
            F.slice("words", start.cast("int") + 1, length.cast("int")), " "
        )

    part_ids = expr(
        f"sequence((anchor - last_window) DIV {windows_per_leaf}, anchor DIV {windows_per_leaf})"
    )
    anchor = col("new_anchor")
    first_window = col("first")
    last_window = col("last")
    return (
        leaves.withColumn("words", regexp_extract_all("words", lit(WORD_PATTERN), 0))
        .withColumn("part", explode(part_ids))
        .withColumn("new_anchor", col("anchor") - col("part") * windows_per_leaf)
        .withColumn("first", greatest(anchor - windows_per_leaf + 1, lit(0)))
        .withColumn("last", least("last_window", anchor))
        .select(
            *_ROW_KEY,
            xxhash64(
                "prefix", slice_words(anchor, lit(window - windows_per_leaf + 1))
            ).alias("prefix"),
            slice_words(first_window, last_window - first_window + window).alias(
                "words"
            ),
            (anchor - first_window).alias("anchor"),
            (last_window - first_window).alias("last_window"),
            transform("starts", lambda start: start + first_window).alias("starts"),
        )
    )


def _collect_spans_by_row(passages: DataFrame) -> DataFrame:
    """Aggregate each row's `spans`, packed as start * 2 ** 32 + end.

    In periodic text a passage starts at nearly every word, so overlapping occurrences are merged
    before being exploded into rows.
    """

    def find_run_boundaries(offset: int) -> Column:
        def is_boundary(start: Column, index: Column) -> Column:
            neighbour = get("starts", index + offset)
            return neighbour.isNull() | (F.abs(neighbour - start) > col("length"))

        return F.filter("starts", is_boundary)

    spans = zip_with(
        find_run_boundaries(-1),
        find_run_boundaries(1),
        lambda first, last: shiftleft(first, 32) + last + col("length"),
    )
    return (
        passages.select(*_ROW_KEY, explode(spans).alias("span"))
        .groupBy(_ROW_KEY)
        .agg(collect_set("span").alias("spans"))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        rows, starts, ends = _merge_spans(*flatten_list_column(batch["spans"]))
        first_words, text_ends = words.bounds[rows], words.offsets[1:] - 1
        word_starts = np.append(words.starts, len(words.raw))
        byte_starts = word_starts[first_words + starts]
        byte_ends = np.minimum(word_starts[first_words + ends], text_ends[rows])

        segments_by_row, cursors = [[] for _ in text_ends], words.offsets[:-1].tolist()
        for row, start, end in zip(
            rows.tolist(), byte_starts.tolist(), byte_ends.tolist()
        ):
            segments_by_row[row].append(words.raw[cursors[row] : start])
            cursors[row] = end
        texts = [
            b"".join([*segments, words.raw[start:end]])
            for segments, start, end in zip(
                segments_by_row, cursors, text_ends.tolist()
            )
        ]
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(
                    np.int64
                ),
                "removed": to_list_column(
                    spans, np.bincount(rows, minlength=len(texts))
                ),
            }
        )


def _merge_spans(
    packed_spans: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. Returns row indices, starts and ends."""
    rows = np.repeat(np.arange(len(counts)), counts) << 32
    starts = np.sort(rows | packed_spans >> 32)
    ends = np.sort(rows | packed_spans & 0xFFFFFFFF)
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
