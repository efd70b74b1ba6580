"""Benchmark decontamination: detect documents that leak benchmark items.

Items are indexed with BM25, and every passage of every document is run as a query. Candidates that
score high enough are verified by word n-gram overlap between the document and the item's question
and answer. Matching ignores case and punctuation.

The index is shipped to the executors, so documents are never shuffled. A large benchmark is split
into size-bounded shards, with one scan of the documents per shard. IDF weights are computed over
the whole benchmark, so sharding does not affect scores.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tallymill.llm.arrays import (
    contains,
    distinct,
    to_list_column,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_size,
)
from tallymill.llm.bm25 import BlockMaxIndex, CollectionStats
from tallymill.llm.frames import limit_arrow_batches, empty_if_null, stored
from tallymill.llm.words import Words, hash_ngrams
from tallymill.storage import release_materialized

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "score": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
}
_LEAKS_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


class LeakCriteria(NamedTuple):
    """Thresholds for deciding that a document leaks a benchmark item.

    Items are indexed as overlapping chunks of up to `piece_words` words. Passages are twice as long
    with 50% overlap, so any chunk fits entirely within one. A passage must reach `min_score` times
    a chunk's BM25 self-score. The document must then match at least `min_words` words of the item
    in n-grams of length `run_words`, covering `min_overlap` of either the question or an answer of
    at least `min_words` words.

    Exact matches of `quote_words` consecutive words, and complete questions or answers of at least
    `min_words` words, are always detected: each chunk's threshold is capped at the score of its
    lowest-scoring such match.
    """

    min_score: float = 0.4
    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 4
    quote_words: int = 13
    piece_words: int = 32


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer`, using the last sentence or line as the answer."""
    text = empty_if_null("text")
    prefix = regexp_extract(text, r"(?s)\A.*(?:[.?!]\s|\n)(?=\S)", 0)
    question = when(prefix == "", text).otherwise(prefix)
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    *,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each document's `doc_id` and its `leaks` of `items` (`item_id`, `question`, `answer`).

    Each leak has the `item_id`, the best passage `score`, and the fractions of question and answer
    words matched in the full document. Null texts, questions and answers are treated as empty.
    Items shorter than `min_words` words could match by chance and are never reported. Items are
    deduplicated; duplicate documents and null IDs each produce a row. Other columns are ignored.
    Empty `documents` yields no rows, and empty `items` yields empty `leaks` arrays.

    `shard_bytes` sets the approximate size of the items per index and does not affect the result.
    """
    leaks_df = _with_leaks(
        documents.select("doc_id", "text"), items, criteria, shard_bytes
    )
    return leaks_df.select("row.doc_id", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    *,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak, preserving all columns."""
    leaks_df = _with_leaks(documents, items, criteria, shard_bytes)
    return leaks_df.filter(size("leaks") == 0).select("row.*")


def _with_leaks(
    documents: DataFrame, items: DataFrame, criteria: LeakCriteria, shard_bytes: int
) -> DataFrame:
    if min(criteria) <= 0 or criteria.quote_words > criteria.piece_words:
        raise ValueError(
            "All criteria of a leak must be positive, and a quotation fit in a piece."
        )
    limit_arrow_batches(documents.sparkSession)
    leaks_df = previous_df = documents.select(
        struct("*").alias("row"), array().cast(_LEAKS_TYPE).alias("leaks")
    )
    for shard_id, (shard, stats) in enumerate(
        _iter_shards(items, criteria, shard_bytes)
    ):
        if shard_id:
            # Materialize the previous shard's results so that no task holds two indexes.
            leaks_df = stored(leaks_df)
            release_materialized(previous_df)
            previous_df = leaks_df
        shard_leaks = _LeakFinder(shard, stats, criteria).leaks(col("row.text"))
        leaks_df = leaks_df.withColumn("leaks", concat("leaks", shard_leaks))
    return leaks_df


def _iter_shards(
    items: DataFrame, criteria: LeakCriteria, shard_bytes: int
) -> Iterator[tuple[pa.Table, CollectionStats]]:
    """Collect one shard at a time, along with benchmark-wide statistics for its terms."""
    items = items.select(
        col("item_id").cast("long"),
        empty_if_null("question").alias("question"),
        empty_if_null("answer").alias("answer"),
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(octet_length("question") + octet_length("answer") + 16)
    ).first()
    if not total_bytes:
        return
    num_shards = ceil(total_bytes / shard_bytes)
    sharded_items = items.withColumn("shard", pmod(xxhash64("*"), lit(num_shards)))
    schema = "shard long, length long, words array<long>"
    chunks = stored(
        sharded_items.mapInArrow(partial(_tokenize_chunks, criteria), schema)
    )
    chunk_stats = chunks.agg(count("*"), avg("length")).first()
    term_stats = stored(
        chunks.select("shard", explode("words").alias("word"))
        .groupBy("shard", "word")
        .count()
        .withColumn("count", F.sum("count").over(Window.partitionBy("word")))
    )
    for shard_id in range(num_shards):
        shard, shard_terms = (
            df.filter(col("shard") == shard_id).toArrow()
            for df in (sharded_items, term_stats)
        )
        words = shard_terms["word"].to_numpy().view(np.uint64)
        doc_freqs = shard_terms["count"].to_numpy()
        sorted_shard = shard.sort_by([(name, "ascending") for name in items.columns])
        yield sorted_shard, CollectionStats(*chunk_stats, words, doc_freqs)
    release_materialized(chunks, term_stats)


def _hashed(items: pa.Table | pa.RecordBatch) -> list[list[np.ndarray]]:
    """Return per-item word hashes as two lists: one for questions and one for answers."""
    columns = (Words.plain(items[name]) for name in ("question", "answer"))
    return [np.split(words.hashes(), words.bounds[1:-1]) for words in columns]


def _pieces(
    question: np.ndarray, answer: np.ndarray, criteria: LeakCriteria
) -> list[np.ndarray]:
    """Split an item into overlapping chunks so every span of `quote_words` words fits in one.

    A question or answer with at least `min_words` but fewer than `quote_words` words also becomes
    a separate chunk.
    """
    words = np.append(question, answer)
    overlap = criteria.quote_words - 1
    if len(words) < criteria.min_words:
        return []
    num_ngrams = max(len(words) - overlap, 1)
    num_chunks = ceil(num_ngrams / (criteria.piece_words - overlap))
    offsets = [num_ngrams * i // num_chunks for i in range(num_chunks + 1)]
    short_chunks = [
        part
        for part in (question, answer)
        if criteria.min_words <= len(part) <= overlap
    ]
    return [
        words[start : end + overlap] for start, end in pairwise(offsets)
    ] + short_chunks


def _tokenize_chunks(
    criteria: LeakCriteria, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk with its `shard`, `length` and distinct word hashes (`words`)."""
    for batch in batches:
        chunks_by_item = [_pieces(*item, criteria) for item in zip(*_hashed(batch))]
        if chunks := [chunk for item_chunks in chunks_by_item for chunk in item_chunks]:
            words = [distinct(chunk.view(np.int64)) for chunk in chunks]
            yield pa.record_batch(
                {
                    "shard": batch["shard"]
                    .to_numpy()
                    .repeat([len(item_chunks) for item_chunks in chunks_by_item]),
                    "length": [len(chunk) for chunk in chunks],
                    "words": to_list_column(
                        np.concatenate(words), [len(hashes) for hashes in words]
                    ),
                }
            )


class _LeakFinder:
    """Leak detector backed by a BM25 index over one shard of benchmark items."""

    def __init__(self, items: pa.Table, stats: CollectionStats, criteria: LeakCriteria):
        self._items = list(zip(items["item_id"].to_pylist(), *_hashed(items)))
        self._criteria, self._index = criteria, None
        item_chunk_pairs = [
            (item_idx, chunk)
            for item_idx, (_, question, answer) in enumerate(self._items)
            for chunk in _pieces(question, answer, criteria)
        ]
        if item_chunk_pairs:
            # Equal-length chunks share length normalization, so sorting tightens block-max bounds.
            self._item_of_piece, chunks = zip(
                *sorted(item_chunk_pairs, key=lambda pair: len(pair[1]))
            )
            self._index = BlockMaxIndex(chunks, stats, sure_run=criteria.quote_words)

    def leaks(self, text: Column) -> Column:
        @arrow_udf(_LEAKS_TYPE)
        def benchmark_leaks(texts: pa.Array) -> pa.Array:
            leaks_by_doc = [
                leaks
                for rows in slice_by_text_size(texts)
                for leaks in self._find(texts[rows])
            ]
            return pa.array(leaks_by_doc, pa.list_(pa.struct(_LEAK_FIELDS)))

        return (
            benchmark_leaks(empty_if_null(text))
            if self._index
            else array().cast(_LEAKS_TYPE)
        )

    def _find(self, texts: pa.Array) -> Iterator[list[tuple]]:
        words = Words.plain(texts)
        hashes = words.hashes()
        for (start, end), scores in zip(words.spans(), self._retrieve(words, hashes)):
            yield list(self._verify(hashes[start:end], scores))

    def _retrieve(self, words: Words, hashes: np.ndarray) -> list[dict[int, float]]:
        """Query with every passage and return each document's best score per candidate item."""
        stride = self._criteria.piece_words
        passage_counts = np.maximum((words.counts - 1) // stride, 1)
        doc_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        starts = words.bounds[doc_indices] + stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + 2 * stride, words.bounds[doc_indices + 1])

        terms = self._index.terms(hashes)
        term_offsets = lengths_to_offsets(terms >= 0)
        lengths = term_offsets[ends] - term_offsets[starts]
        passage_terms = terms[terms >= 0][concat_ranges(term_offsets[starts], lengths)]
        pairs = distinct(
            np.repeat(np.arange(len(doc_indices)) << 32, lengths) | passage_terms
        )
        matches = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._criteria.min_score
        )

        scores_by_doc = [{} for _ in passage_counts]
        for passage_idx, chunk_idx, score in matches:
            scores = scores_by_doc[doc_indices[passage_idx]]
            item_idx = self._item_of_piece[chunk_idx]
            scores[item_idx] = max(min(score, 1.0), scores.get(item_idx, 0))
        return scores_by_doc

    def _verify(
        self, doc_hashes: np.ndarray, scores: dict[int, float]
    ) -> Iterator[tuple]:
        criteria, doc_ngrams = self._criteria, {}

        def count_matched_words(
            hashes: np.ndarray, ngram_size: int = criteria.run_words
        ) -> int:
            n = min(ngram_size, len(hashes))
            if not n:
                return 0
            if n not in doc_ngrams:
                doc_ngrams[n] = distinct(hash_ngrams(doc_hashes, n))
            match_mask = contains(doc_ngrams[n], hash_ngrams(hashes, n))
            return int(np.count_nonzero(np.convolve(match_mask, np.ones(n))))

        for item_idx, score in scores.items():
            item_id, question, answer = self._items[item_idx]
            question_hits = count_matched_words(question)
            answer_hits = count_matched_words(answer)
            overlaps = question_hits / max(len(question), 1), answer_hits / max(
                len(answer), 1
            )
            best_overlap = (
                max(overlaps) if len(answer) >= criteria.min_words else overlaps[0]
            )
            meets_thresholds = (
                question_hits + answer_hits >= criteria.min_words
                and best_overlap >= criteria.min_overlap
            )
            if meets_thresholds or count_matched_words(
                np.append(question, answer), criteria.quote_words
            ):
                yield item_id, score, *overlaps
