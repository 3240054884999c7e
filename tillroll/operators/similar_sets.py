"""Set similarity join using banded MinHash LSH (Broder, 1997), with exact verification of candidate pairs.

Whether two sets become a candidate pair depends only on those two sets, regardless of their size or of how many other
sets there are.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.limits import MAX_SET_ITEMS
from tillroll.operators.arrays import Batches, in_steps, to_list_array
from tillroll.operators.baskets import collect_baskets, pair_counts
from tillroll.operators.joins import lookup_join, tiled_join
from tillroll.workspace import (
    materialize,
    release_materialized,
    repartition_across_cores,
)

# Number of bands whose buckets are all on disk at once. Only buckets with more than one set are kept after a pass.
BANDS_PER_PASS = 128
# A MinHash signature has hundreds of values, so limit the number of signatures a task holds at once.
SETS_PER_STEP = 512

ListFunction = Callable[[pa.Array], pa.Array]


def similar_pairs(
    members: DataFrame,
    min_jaccard: float,
    miss_rate: float = 0.02,
    hashes_per_band: int = 5,
) -> DataFrame:
    """Find pairs of sets with Jaccard similarity of at least ``min_jaccard``, given distinct (set id, item) rows.

    Returns ``id_a`` < ``id_b`` with exact ``n_shared`` and ``jaccard``. ``miss_rate`` is the false negative rate at
    the threshold; more similar pairs are missed far less often, and identical sets are never missed. Raising
    ``hashes_per_band`` requires more bands but produces fewer false positive candidates.
    """
    sets = _SetsBySize(materialize(members.toDF("id", "item")))
    overlaps = sets.measure(
        sets.candidates(
            count_required_bands(min_jaccard, miss_rate, hashes_per_band),
            hashes_per_band,
        )
    )
    scored_pairs = overlaps.selectExpr(
        "id_a", "id_b", "n_shared", "n_shared / (size_a + size_b - n_shared) AS jaccard"
    )
    return sets.for_every_copy(scored_pairs.filter(F.col("jaccard") >= min_jaccard))


def count_required_bands(
    min_jaccard: float, miss_rate: float, hashes_per_band: int
) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at the threshold."""
    return math.ceil(
        math.log(miss_rate)
        / math.log1p(-min(min_jaccard**hashes_per_band, 1 - miss_rate))
    )


class _SetsBySize:
    """Sets split by size: regular sets are arrays, deduplicated in ``distinct``, and ``oversized`` ones remain rows."""

    def __init__(self, members: DataFrame) -> None:
        self.members = members
        self.limit = MAX_SET_ITEMS.of(members)
        sizes = members.groupBy("id").agg(F.count("*").alias("size"))
        self.oversized = materialize(sizes.filter(F.col("size") > self.limit))
        self.has_oversized = not self.oversized.isEmpty()
        regular_members = lookup_join(members, self.oversized, "id", "left_anti")
        self.arrays = regular_members.groupBy("id").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
        by_items = self.arrays.groupBy("items")
        self.distinct = materialize(
            by_items.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )

    def candidates(self, n_bands: int, hashes_per_band: int) -> DataFrame:
        """Return the id pairs of sets that share an LSH bucket in at least one band."""
        collisions = []
        for first_band in range(0, n_bands, BANDS_PER_PASS):
            buckets = materialize(
                self._buckets(
                    range(first_band, min(first_band + BANDS_PER_PASS, n_bands)),
                    hashes_per_band,
                )
            )
            shared_buckets = materialize(
                buckets.groupBy("bucket").count().filter("count > 1").drop("count")
            )
            collisions.append(
                materialize(lookup_join(buckets, shared_buckets, "bucket", "left_semi"))
            )
            release_materialized(buckets, shared_buckets)
        baskets = collect_baskets(reduce(DataFrame.union, collisions), ["bucket"], "id")
        release_materialized(*collisions)
        return (
            pair_counts(baskets, min_count=1)
            .select("item_a", "item_b")
            .toDF("id_a", "id_b")
        )

    def measure(self, pairs: DataFrame) -> DataFrame:
        """Add both set sizes and ``n_shared``. If either set is oversized, look up each item of the smaller set."""
        set_lookup = self.distinct.select(
            "id", F.size("items").cast("bigint").alias("size"), "items"
        )
        set_lookup = set_lookup.unionByName(self.oversized, allowMissingColumns=True)
        for side in "ab":
            pairs = lookup_join(
                pairs,
                set_lookup.toDF(f"id_{side}", f"size_{side}", f"items_{side}"),
                f"id_{side}",
            )
        pair_cols = ["id_a", "id_b", "size_a", "size_b"]
        regular_overlaps = pairs.dropna().select(
            *pair_cols, F.size(F.array_intersect("items_a", "items_b")).cast("bigint")
        )
        if not self.has_oversized:
            return regular_overlaps.toDF(*pair_cols, "n_shared")
        oversized_pairs = pairs.filter("items_a IS NULL OR items_b IS NULL")
        smaller_set_items = tiled_join(
            oversized_pairs.selectExpr(
                *pair_cols, "if(size_a < size_b, id_a, id_b) AS id"
            ),
            self.members,
            ["id"],
        )
        probes = smaller_set_items.withColumn("id", F.expr("if(id = id_a, id_b, id_a)"))
        oversized_overlaps = (
            probes.join(self.members, ["id", "item"], "left_semi")
            .groupBy(pair_cols)
            .count()
        )
        return regular_overlaps.union(oversized_overlaps).toDF(*pair_cols, "n_shared")

    def for_every_copy(self, distinct_pairs: DataFrame) -> DataFrame:
        """Expand pairs of deduplicated sets to all original ids, and add the pairs of ids with identical sets."""
        if self.distinct.filter("copies > 1").isEmpty():
            return distinct_pairs
        id_mapping = lookup_join(
            self.arrays, self.distinct.withColumnRenamed("id", "set"), "items"
        ).select("set", "id")
        id_mapping = materialize(id_mapping.union(self.oversized.select("id", "id")))
        self_pairs = self.distinct.filter("copies > 1").select(
            "id", "id", F.size("items"), F.lit(1.0)
        )
        pairs = distinct_pairs.union(self_pairs).toDF(
            "set_a", "set_b", "n_shared", "jaccard"
        )
        for side in "ab":
            pairs = tiled_join(
                pairs, id_mapping.toDF(f"set_{side}", side), [f"set_{side}"]
            )
        deduplicated = pairs.filter("set_a != set_b OR a < b")
        return deduplicated.select(
            F.least("a", "b").alias("id_a"),
            F.greatest("a", "b").alias("id_b"),
            "n_shared",
            "jaccard",
        )

    def _buckets(self, bands: range, hashes_per_band: int) -> DataFrame:
        """Compute each set's LSH ``bucket`` per band. Oversized sets are hashed in chunks and the signatures merged."""
        compute_signatures = _make_minhash_function(
            range(bands.start * hashes_per_band, bands.stop * hashes_per_band)
        )
        compute_band_keys = _make_band_key_function(len(bands), hashes_per_band)
        item_hashes = F.transform("items", lambda item: F.xxhash64(item))
        band_keys = _map_lists(
            repartition_across_cores(self.distinct).select("id", item_hashes),
            lambda values: compute_band_keys(compute_signatures(values)),
        )
        if self.has_oversized:
            chunk_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / self.limit))
            chunks = lookup_join(self.members, self.oversized, "id").groupBy(
                "id", chunk_id
            )
            chunk_signatures = _map_lists(
                chunks.agg(F.collect_list("item").alias("items")).select(
                    "id", item_hashes
                ),
                compute_signatures,
            )
            min_hashes = (
                chunk_signatures.select("id", F.posexplode("values"))
                .groupBy("id", "pos")
                .agg(F.min("col").alias("col"))
            )
            signatures = min_hashes.groupBy("id").agg(
                F.sort_array(F.collect_list(F.struct("pos", "col")))["col"]
            )
            band_keys = band_keys.union(_map_lists(signatures, compute_band_keys))
        return band_keys.select("id", F.explode("values").alias("bucket"))


def _map_lists(df: DataFrame, func: ListFunction) -> DataFrame:
    """Apply ``func`` to the array column of (id, numeric array) rows, returning ``id`` and ``values``."""

    def map_batches(batches: Batches) -> Batches:
        for batch in in_steps(batches, SETS_PER_STEP):
            yield pa.record_batch({"id": batch["id"], "values": func(batch["values"])})

    return df.toDF("id", "values").mapInArrow(
        map_batches, f"id {df.dtypes[0][1]}, values array<bigint>"
    )


def _make_minhash_function(hash_indices: Sequence[int]) -> ListFunction:
    """Build a function that maps lists of item hashes to MinHash signatures, with one value per hash index."""
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=max(hash_indices) + 1)[
            hash_indices
        ]
        | 1
    )

    def compute_signatures(item_hashes: pa.Array) -> pa.Array:
        values = pc.list_flatten(item_hashes).to_numpy()
        sizes = pc.list_value_length(item_hashes).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        return to_list_array(
            np.column_stack(
                [
                    np.minimum.reduceat(values * factor, offsets)
                    for factor in multipliers
                ]
            )
        )

    return compute_signatures


def _make_band_key_function(n_bands: int, hashes_per_band: int) -> ListFunction:
    """Build a function that hashes each band of ``hashes_per_band`` signature values to a bucket key."""
    multipliers = np.random.default_rng(1).integers(2**63, size=hashes_per_band) | 1

    def compute_band_keys(signatures: pa.Array) -> pa.Array:
        return to_list_array(
            pc.list_flatten(signatures).to_numpy().reshape(-1, n_bands, hashes_per_band)
            @ multipliers
        )

    return compute_band_keys
