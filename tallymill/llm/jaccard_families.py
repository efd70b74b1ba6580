"""Jaccard similarity self-join within families (candidate groups) of shingle sets, of any size.

A family that fits in one slice is processed as a single tile. Larger families are mostly
near-duplicates, so each member is first compared only with the family's centre. Members close to
it form the core. They are guaranteed to match each other, so their links are counted without
pairwise comparisons. Only pairs with a non-core member are compared, in tiles of two slices each.

The cost is therefore linear in the number of close duplicates. It is quadratic, with bounded task
size, only when a group's pairwise similarities are all near the threshold.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallymill.functions.columns import zero_if_null
from tallymill.llm.frames import stored
from tallymill.llm.jaccard_tiles import compute_centre, select_core_members, join_tile
from tallymill.operators.joins import lookup_join
from tallymill.storage import release_materialized

# Fixed cost per set, added to its shingle count. Limits the number of very small sets in a tile.
_SET_OVERHEAD = 64


def compute_family_links(
    members: DataFrame, n: int, threshold: Fraction, slice_shingles: int
) -> DataFrame:
    """Materialize rows of `set_id`, a connected `root` and `links` (total copies of matching sets).

    A set may have multiple rows; each matching set is counted in exactly one of them.
    """

    def compute_tile_links(tile: pa.Table) -> pa.Table:
        return join_tile(tile, n, threshold)

    def run_tiled_join(flagged_members: DataFrame) -> DataFrame:
        tiles = _replicate_to_tiles(flagged_members, slice_shingles).groupBy(
            "family", "low_slice", "high_slice"
        )
        return tiles.applyInArrow(
            compute_tile_links, "set_id long, root long, links long"
        )

    num_slices = _slice_count(lit(True), slice_shingles).alias("slices")
    large_families = stored(
        members.groupBy("family").agg(num_slices).filter("slices > 1")
    )
    if large_families.isEmpty():
        links = stored(run_tiled_join(members.withColumn("core", lit(False))))
    else:
        cores = stored(
            _find_family_cores(members, large_families, n, threshold).withColumn(
                "core", lit(True)
            )
        )
        flagged_members = stored(
            members.join(cores, ["set_id", "family"], "left").fillna({"core": False})
        )
        links = stored(
            run_tiled_join(flagged_members).union(
                _build_core_links(flagged_members.filter("core"))
            )
        )
        release_materialized(cores, flagged_members)
    release_materialized(large_families)
    return links


def _slice_count(condition: Column, slice_shingles: int) -> Column:
    total_cost = zero_if_null(F.sum(when(condition, col("size") + _SET_OVERHEAD)))
    return least(count_if(condition), ceil(total_cost / slice_shingles))


def _assign_slice(num_slices_col: str) -> Column:
    return pmod(xxhash64("set_id"), col(num_slices_col))


def _find_family_cores(
    members: DataFrame, large_families: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return the core members of large families.

    Any centre gives correct results, so it is computed from a single slice.
    """

    def find_centre(slice_members: pa.Table) -> pa.Table:
        return compute_centre(slice_members, n)

    def select_core(slice_members: pa.Table, centre: pa.Table) -> pa.Table:
        return select_core_members(slice_members, centre, n, threshold)

    large_family_members = lookup_join(
        members.select("set_id", "family", "text"), large_families, "family"
    )
    centres = (
        large_family_members.filter(_assign_slice("slices") == 0)
        .groupBy("family")
        .applyInArrow(find_centre, "family long, centre array<long>")
        .join(large_families, "family")
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    )
    return (
        large_family_members.withColumn("slice", _assign_slice("slices"))
        .groupBy("family", "slice")
        .cogroup(centres.groupBy("family", "slice"))
        .applyInArrow(select_core, "set_id long, family long")
    )


def _build_core_links(core: DataFrame) -> DataFrame:
    """Count core links: `visitor` rows link only to non-visitors, other rows to the whole core."""
    core = core.select("set_id", "family", "visitor", "copies")
    totals = core.groupBy("family").agg(
        F.min("set_id").alias("root"),
        F.sum("copies").alias("everyone"),
        F.sum(when(~col("visitor"), col("copies"))).alias("residents"),
    )
    links = expr("if(visitor, residents, everyone - copies)").alias("links")
    return (
        lookup_join(core, totals, "family")
        .select("set_id", "root", links)
        .filter("links > 0")
    )


def _replicate_to_tiles(flagged_members: DataFrame, slice_shingles: int) -> DataFrame:
    """Replicate each member to every tile with its slice. Core slice IDs count down from -1."""
    is_core = col("core")
    family_stats = (
        flagged_members.groupBy("family")
        .agg(
            count("*").alias("members"),
            _slice_count(is_core, slice_shingles).alias("inner"),
            _slice_count(~is_core, slice_shingles).alias("outer"),
        )
        .filter((col("members") > 1) & (col("outer") > 0))
    )
    slice_id = when(is_core, -1 - _assign_slice("inner")).otherwise(
        _assign_slice("outer")
    )
    paired_slice_ids = sequence(
        when(is_core, 0).otherwise(-col("inner")), col("outer") - 1
    )
    return (
        lookup_join(flagged_members, family_stats, "family")
        .withColumn("slice", slice_id)
        .withColumn("other", explode(paired_slice_ids))
        .withColumn("low_slice", least("slice", "other"))
        .withColumn("high_slice", greatest("slice", "other"))
        .drop("size", "core", "members", "inner", "outer", "other")
    )
