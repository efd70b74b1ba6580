"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate identical shingle sets, recording the number of copies of each.
2. Apply prefix filtering. With shingles in a global order, rarest first, two similar sets must
   share a shingle in their prefixes. Most prefixes contain only shingles unique to their set, so
   those sets are pruned.
3. Build an inverted index on the remaining prefixes. Each set is assigned to a family, identified
   by its longest posting list, so a large cluster of near-duplicates forms only a few families. A
   set is also replicated as a visitor to each higher-ranked family found in its posting lists.
   Every similar pair is therefore compared in exactly one family.
4. Find the links within each family using `jaccard_families`, which never materializes the pairs,
   and merge the results with connected components.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    least,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.columns import zero_if_null
from tallymill.llm.arrays import to_list_column, split_batches
from tallymill.llm.frames import (
    select_id_and_text,
    limit_arrow_batches,
    empty_if_null,
    stored,
)
from tallymill.llm.jaccard_families import compute_family_links
from tallymill.llm.jaccard_tiles import build_shingle_sets
from tallymill.operators.components import connected_components
from tallymill.operators.joins import lookup_join
from tallymill.storage import release_materialized

_PROFILE_SCHEMA = "doc_id long, text_hash long, digest string, size long, n_counted long, leading array<long>"


def find_similar_documents(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    slice_shingles: int = 400_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the minimum id in
    its connected component), `n_links` (the number of other rows it matches), `text_hash`
    (`xxhash64` of the text) and `leads` (whether it has the minimum id in its component, with
    ties broken by the minimum hash).

    A text that is null or has no words has no links and forms its own component. A row with a
    null id has no links and a null component. Rows that share an id are treated as separate
    documents, so duplicate rows link to each other. Texts are compared in full, other columns are
    ignored, and empty input returns an empty result. Each task holds two slices of about
    `slice_shingles` shingles; this setting does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and shingles need a word."
        )
    limit_arrow_batches(documents.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    profiles = stored(
        texts.mapInArrow(
            partial(_build_shingle_profiles, shingle_words, min_similarity),
            _PROFILE_SCHEMA,
        )
    )
    sets = stored(_deduplicate_sets(profiles))
    prefixes = stored(_find_shared_prefixes(sets, min_similarity))
    index = stored(_index(prefixes))
    assignments = stored(_assign_families(index, min_similarity))
    # Duplicate input rows would otherwise produce multiple text rows per set.
    set_texts = texts.join(prefixes, ["doc_id", "text_hash"]).dropDuplicates(["set_id"])
    members = stored(
        assignments.join(set_texts.drop("doc_id", "text_hash", "size"), "set_id")
    )
    links = compute_family_links(members, shingle_words, min_similarity, slice_shingles)
    linked_sets = stored(_assign_components(sets, links))
    leaders = linked_sets.groupBy("root").agg(F.min("first_row").alias("leader"))
    components = stored(
        lookup_join(linked_sets.select("digest", "root", "n_links"), leaders, "root")
    )
    result = stored(
        lookup_join(profiles.drop("leading"), components, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
            zero_if_null("n_links").alias("n_links"),
            "text_hash",
            expr("leader IS NULL OR leader = struct(doc_id, text_hash)").alias("leads"),
        )
    )
    release_materialized(
        profiles,
        sets,
        prefixes,
        index,
        assignments,
        members,
        links,
        linked_sets,
        components,
    )
    return result


def drop_near_duplicates(documents: DataFrame, **join_options) -> DataFrame:
    """Keep the row with the minimum id in each group of similar documents, with all its columns.

    See `find_similar_documents` for the grouping and options. Rows with the same id and text are
    deduplicated. Rows with a null id or no words belong to no group and are retained.
    """
    join_keys = ["doc_id", "text_hash"]
    components = find_similar_documents(documents, **join_options)
    leaders = stored(
        components.filter("leads AND doc_id IS NOT NULL").groupBy(join_keys).count()
    )
    release_materialized(components)
    keyed_rows = documents.select(
        col("doc_id").cast("long"),
        xxhash64(empty_if_null("text")).alias("text_hash"),
        struct("*").alias("row"),
    )
    deduplicated = keyed_rows.join(leaders, join_keys, "left_semi")
    if not leaders.filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(join_keys)
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def _max_counted_hash(threshold: Fraction) -> int:
    """Return the largest shingle hash that is ordered by exact frequency.

    Shingles above this cutoff sort last, by hash. Any ordering produces the same links. Counting
    slightly more than the prefix fraction of the shingles is enough to fill prefixes with rare
    ones, and is much cheaper than counting them all.
    """
    counted_fraction = min(1 - threshold + Fraction(1, 10), 1)
    return int(counted_fraction * (2**64 - 1)) - 2**63


def _build_shingle_profiles(
    shingle_words: int, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the digest, size and candidate prefix shingles of each row's shingle set."""
    max_counted_hash = np.int64(_max_counted_hash(threshold))
    for batch in split_batches(batches):
        sets = build_shingle_sets(batch["text"], shingle_words)
        n_counted = [
            int(np.searchsorted(shingles, max_counted_hash, "right"))
            for shingles in sets
        ]
        prefixes = [
            shingles[: max(count, len(shingles) - ceil(threshold * len(shingles)) + 1)]
            for shingles, count in zip(sets, n_counted)
        ]
        digests = [
            xxhash.xxh3_128_hexdigest(shingles) if has_id and len(shingles) else None
            for shingles, has_id in zip(sets, batch["doc_id"].is_valid().to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": pa.array(digests, pa.string()),
                "size": [len(shingles) for shingles in sets],
                "n_counted": n_counted,
                "leading": to_list_column(
                    np.concatenate(prefixes), [len(prefix) for prefix in prefixes]
                ),
            }
        )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest", "size", "n_counted")
        .agg(
            F.min(struct("doc_id", "text_hash")).alias("first_row"),
            F.count("*").alias("copies"),
            first("leading").alias("leading"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def _find_shared_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix without its `n_private` unique shingles, dropping empty prefixes."""
    postings = sets.select("set_id", explode("leading").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    is_counted = col("shingle") <= _max_counted_hash(threshold)
    sort_key = struct(when(is_counted, col("count")).otherwise(2**63 - 1), "shingle")
    sorted_shingles = (
        lookup_join(postings, shared_shingles, "shingle")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(sort_key))["shingle"].alias("shared"),
            count_if(is_counted).alias("n_shared"),
        )
    )
    max_distance = 1 - threshold
    prefix_length = expr(
        f"size * {max_distance.numerator} DIV {max_distance.denominator} + 1 - n_private"
    )
    return (
        sets.select("set_id", "first_row.*", "size", "copies", "n_counted")
        .join(sorted_shingles, "set_id")
        .withColumn("n_private", col("n_counted") - col("n_shared"))
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, prefix_length.cast("int")))
        .drop("shared", "n_shared", "n_counted")
    )


def _index(prefixes: DataFrame) -> DataFrame:
    """Build an inverted index on shared prefix shingles.

    `rest` is the number of shingles in the set from the indexed position onward.
    """
    postings = prefixes.select(
        "set_id", "size", "n_private", posexplode("prefix").alias("place", "shingle")
    ).selectExpr("set_id", "size", "shingle", "size - n_private - place AS rest")
    posting_counts = postings.groupBy("shingle").count().filter("count > 1")
    longest_list = F.max(struct("count", "shingle")).over(Window.partitionBy("set_id"))
    return (
        lookup_join(postings, posting_counts, "shingle")
        .withColumn("home", longest_list)
        .drop("count")
    )


def _assign_families(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to its own family, and as a visitor to higher-ranked ones it may match in."""
    host_bounds = index.groupBy("shingle", col("home").alias("host")).agg(
        F.min("size").alias("least_size"), F.max("rest").alias("most_rest")
    )
    max_overlap = least("rest", "most_rest")
    min_size_sum = col("size") + col("least_size")
    visitors = lookup_join(index, host_bounds, "shingle").filter(
        (col("host") > col("home"))
        & (
            max_overlap * (threshold.numerator + threshold.denominator)
            >= min_size_sum * threshold.numerator
        )
    )
    return (
        index.selectExpr("set_id", "size", "home.shingle AS family", "false AS visitor")
        .union(visitors.selectExpr("set_id", "size", "host.shingle", "true"))
        .distinct()
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the component `root` and `n_links` for each set that has a link or a duplicate."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    # Union the three tables so a single aggregation can merge their columns per set.
    combined = (
        sets.select("set_id", "digest", "first_row", (col("copies") - 1).alias("links"))
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
    )
    return (
        combined.groupBy("set_id")
        .agg(
            F.max("digest").alias("digest"),
            F.max("first_row").alias("first_row"),
            F.sum("links").alias("n_links"),
            coalesce(F.max("root"), "set_id").alias("root"),
        )
        .filter("n_links > 0")
    )
