"""Shared steps of the Jaccard similarity joins, using only built-in Spark functions.

They operate on *ranked sets*: rows of ``set_id``, ``size``, ``shared`` and ``novelty``. ``shared`` lists the tokens
that also occur in another set, by ascending corpus frequency; the other tokens cannot contribute to any overlap.
``novelty`` is the mean inverse frequency of all tokens, and is lowest for the original in a group of near duplicates.
"""

import math
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.limits import Limit
from tillroll.llm.corpus import materialize_with_shuffle_cleanup
from tillroll.operators.graph import connected_components, build_undirected_graph
from tillroll.operators.joins import lookup_join

Counts = TypeVar("Counts", Column, np.ndarray, int)

# Below this similarity, the symmetric difference of two sets is larger than their intersection.
FAMILY_SIMILARITY_PERCENT = 50
MIN_SETTLED_SHARE = 0.25
# Maximum number of sets, or posting list entries, per partition. Each task compares two partitions.
MAX_SETS_PER_PARTITION = Limit("spark.tillroll.partSets", 512)


def as_percent(similarity: float) -> int:
    """Convert a Jaccard threshold to an integer percentage, so that comparisons with it are exact."""
    percent = round(similarity * 100)
    if not 0 < percent <= 100 or abs(percent - similarity * 100) > 1e-9:
        raise ValueError(
            f"The similarity must be a multiple of 0.01 between 0.01 and 1, not {similarity}."
        )
    return percent


def meets_jaccard_threshold(
    overlap: Counts, size: Counts, other_size: Counts, threshold_pct: int
) -> Counts:
    """Check whether two sets with this overlap have a Jaccard similarity of at least ``threshold_pct``."""
    return overlap * (100 + threshold_pct) >= (size + other_size) * threshold_pct


def count_overlap(tokens_col: str, other_tokens_col: str) -> Column:
    """Count the tokens that two sets have in common."""
    return F.size(F.array_intersect(tokens_col, other_tokens_col)).cast("bigint")


def prefix_postings(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Prefix filtering: return each ``token`` that could be a set's first shared with a match, and its ``position``."""
    min_overlap = F.floor((F.col("size") * threshold_pct + 99) / 100)
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    passthrough_cols = [name for name in sets.columns if name != "shared"]
    prefixes = sets.select(
        *passthrough_cols,
        (F.col("size") - F.size("shared")).alias("n_own"),
        prefix.alias("prefix"),
    )
    postings = prefixes.select(
        *passthrough_cols, "n_own", F.posexplode("prefix").alias("place", "token")
    )
    return postings.select(
        *passthrough_cols, "token", (F.col("n_own") + F.col("place")).alias("position")
    )


def assign_base_sets(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Delta-encode each set: materialize it with the ``base_id`` of a highly similar set (or its own id) and the
    tokens ``added`` to and ``removed`` from that base.

    Sets that match the same base are marked ``is_core`` and are known to be connected, so near duplicates are grouped
    without pairwise comparison. If many sets share a base without meeting the threshold, they may be near duplicates
    of another set, so they are reassigned among themselves for as long as each pass resolves a large enough fraction.
    """
    core_dfs = []
    families = materialize_with_shuffle_cleanup(_assign_pivots(sets, threshold_pct))
    prev_n_non_core = math.inf
    while True:
        non_core = families.filter("NOT is_core")
        group_sizes = non_core.groupBy("base_id").count()
        n_non_core, max_group_size = (
            group_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        if (
            max_group_size <= MAX_SETS_PER_PARTITION.of(sets)
            or n_non_core > (1 - MIN_SETTLED_SHARE) * prev_n_non_core
        ):
            return reduce(DataFrame.union, core_dfs, families)
        core_dfs.append(families.filter("is_core"))
        families = materialize_with_shuffle_cleanup(
            _assign_pivots(non_core.select(sets.columns), threshold_pct)
        )
        prev_n_non_core = n_non_core


def _assign_pivots(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Compare each set with a single pivot: the lowest-novelty set that shares a prefix token with it."""
    postings = prefix_postings(sets, threshold_pct)
    pivots = postings.groupBy("token").agg(
        F.min(F.struct("novelty", "set_id", "size")).alias("pivot")
    )
    length_filter = meets_jaccard_threshold(
        F.least("size", "pivot.size"),
        F.col("size"),
        F.col("pivot.size"),
        FAMILY_SIMILARITY_PERCENT,
    )
    candidates = lookup_join(
        postings, materialize_with_shuffle_cleanup(pivots), "token"
    ).filter(length_filter)
    best_pivots = candidates.groupBy("set_id").agg(
        F.min("pivot")["set_id"].alias("pivot_id")
    )
    pivot_sets = sets.select("set_id", "size", "shared").toDF(
        "pivot_id", "pivot_size", "pivot_shared"
    )
    assigned = sets.join(best_pivots, "set_id", "left").withColumn(
        "pivot_id", F.coalesce("pivot_id", "set_id")
    )
    paired = lookup_join(
        materialize_with_shuffle_cleanup(assigned), pivot_sets, "pivot_id"
    )

    def matches_pivot(min_similarity_pct: int) -> Column:
        return meets_jaccard_threshold(
            F.col("overlap"), F.col("size"), F.col("pivot_size"), min_similarity_pct
        )

    use_pivot = matches_pivot(min(FAMILY_SIMILARITY_PERCENT, threshold_pct)) & (
        F.col("pivot_id") != F.col("set_id")
    )
    return paired.withColumn("overlap", count_overlap("shared", "pivot_shared")).select(
        *sets.columns,
        F.when(use_pivot, F.col("pivot_id"))
        .otherwise(F.col("set_id"))
        .alias("base_id"),
        F.when(use_pivot, F.array_except("shared", "pivot_shared"))
        .otherwise(F.array())
        .alias("added"),
        F.when(use_pivot, F.array_except("pivot_shared", "shared"))
        .otherwise(F.array())
        .alias("removed"),
        F.when(use_pivot, matches_pivot(threshold_pct))
        .otherwise(True)
        .alias("is_core"),
    )


def get_core_edges(families: DataFrame) -> DataFrame:
    """Return the edges found by ``assign_base_sets``, as pairs of set ids."""
    return families.filter("is_core AND set_id != base_id").select("set_id", "base_id")


def propagate_component_minimum(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each set's ``first`` with the minimum over its connected component. ``edges`` are pairs of set ids."""
    components = connected_components(
        build_undirected_graph(edges.withColumn("weight", F.lit(1)))
    )
    members = materialize_with_shuffle_cleanup(
        sets.select("set_id", "first").join(
            components.selectExpr("node AS set_id", "group"), "set_id"
        )
    )
    component_mins = materialize_with_shuffle_cleanup(
        members.groupBy("group").agg(F.min("first").alias("smallest"))
    )
    updates = lookup_join(members, component_mins, "group").select("set_id", "smallest")
    return (
        sets.join(updates, "set_id", "left")
        .withColumn("first", F.coalesce("smallest", "first"))
        .drop("smallest")
    )
