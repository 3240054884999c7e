"""Group items into baskets by key and compute exact item and pair co-occurrence counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.limits import MAX_BASKET_ROWS
from tillroll.operators.joins import apply_with_skew_handling, lookup_join
from tillroll.operators.ordering import top_k
from tillroll.workspace import (
    fits_broadcast,
    materialize,
    repartition_across_cores,
    repartition_by_keys,
)

PAIR_COLUMNS = ["item_a", "item_b"]


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets, split by size so that no single row or task has to hold an unbounded basket.

    ``short`` has one row per basket: ``keys``, the sorted ``items`` array, and a compact surrogate key ``number``.
    ``long`` has one row per basket and item: ``keys`` and ``item``. It is None if all baskets are short.
    """

    keys: Sequence[str]
    short: DataFrame
    long: DataFrame | None

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self.short.count() + (
            0 if self.long is None else self.long.select(*self.keys).distinct().count()
        )

    @cached_property
    def item_counts(self) -> DataFrame:
        """The number of baskets ``n`` containing each ``item``."""
        items = self.short.select(F.explode("items").alias("item"))
        if self.long is not None:
            items = items.union(self.long.select("item"))
        return materialize(items.groupBy("item").agg(F.count("*").alias("n")))


def collect_baskets(
    df: DataFrame, keys: Sequence[str], item_col: str, min_items: int = 2
) -> Baskets:
    """Group the distinct values of ``item_col`` by ``keys`` and keep baskets with at least ``min_items`` items.

    Rows with a null key or item are ignored.
    """
    df = df.select(*keys, F.col(item_col).alias("item")).dropna()
    # Count rows by key hash, which is cheaper to shuffle than the keys. At worst, a collision marks a basket as "long".
    hashed = df.withColumn("_digest", F.xxhash64(*keys))
    sizes = hashed.groupBy("_digest").count()
    oversized = materialize(
        sizes.filter(F.col("count") > MAX_BASKET_ROWS.of(df)).select("_digest")
    )

    long_baskets = None
    if not oversized.isEmpty():
        items = materialize(
            lookup_join(hashed, oversized, "_digest", "left_semi")
            .drop("_digest")
            .distinct()
        )
        undersized = materialize(
            items.groupBy(*keys).count().filter(F.col("count") < min_items)
        )
        long_baskets = (
            items
            if undersized.isEmpty()
            else materialize(lookup_join(items, undersized, keys, "left_anti"))
        )
        df = lookup_join(hashed, oversized, "_digest", "left_anti")

    grouped = df.groupBy(*keys).agg(F.sort_array(F.collect_set("item")).alias("items"))
    short_baskets = grouped.filter(F.size("items") >= min_items).withColumn(
        "number", F.monotonically_increasing_id()
    )
    return Baskets(keys, materialize(short_baskets), long_baskets)


def collect_bags(df: DataFrame, keys: Sequence[str], item_col: str) -> DataFrame:
    """Group by ``keys`` and collect non-null items into a sorted ``items`` array, keeping duplicates.

    Each group becomes a single row. For hot keys, duplicates are pre-aggregated across the cluster so that the final
    task receives and sorts each distinct item only once.
    """

    def collect_directly(items_df: DataFrame) -> DataFrame:
        return items_df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(item_col)).alias("items")
        )

    def collect_preaggregated(items_df: DataFrame) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct(item_col, "count")))
        repeated = F.transform(
            entries,
            lambda entry: F.array_repeat(entry[item_col], entry["count"].cast("int")),
        )
        return (
            items_df.groupBy(*keys, item_col)
            .count()
            .groupBy(*keys)
            .agg(F.flatten(repeated).alias("items"))
        )

    return apply_with_skew_handling(
        df.select(*keys, item_col).filter(F.isnotnull(item_col)),
        keys,
        ordinary=collect_directly,
        hot=collect_preaggregated,
    )


def items_after(array_col: str, index_col: str) -> Column:
    """Return the elements of ``array_col`` after the zero-based position in ``index_col``."""
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def pair_counts(baskets: Baskets, min_count: int) -> DataFrame:
    """Return exact counts for the item pairs that co-occur in at least ``min_count`` baskets.

    Columns: ``item_a`` < ``item_b``, their co-occurrence count ``n``, and per-item basket counts ``n_a`` and ``n_b``.
    Pairs from short baskets are generated within each partition and partially aggregated before the shuffle. Short
    baskets have bounded size, so this work is linear in the input. Long baskets mostly skip pair generation; see
    ``add_long_basket_counts``.
    """
    frequent_items = baskets.item_counts.filter(F.col("n") >= min_count)
    can_prune = min_count > 1 and fits_broadcast(frequent_items)

    def prune(df: DataFrame, item_col: str) -> DataFrame:
        return (
            df.join(
                F.broadcast(frequent_items.toDF(item_col, "n")), item_col, "left_semi"
            )
            if can_prune
            else df
        )

    exploded = repartition_across_cores(baskets.short).select(
        "items", F.posexplode("items").alias("place", "item_a")
    )
    pairs = prune(exploded, "item_a").select(
        "item_a", F.explode(items_after("items", "place")).alias("item_b")
    )
    pairs = prune(pairs, "item_b").select(*PAIR_COLUMNS, F.lit(1).alias("n"))
    counts = (
        _sum_pair_counts(pairs)
        if baskets.long is None
        else add_long_basket_counts(pairs, baskets.long, min_count)
    )

    counts = counts.filter(F.col("n") >= min_count)
    return _join_item_values(counts, frequent_items, "n").select(
        *PAIR_COLUMNS, "n", "n_a", "n_b"
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PAIR_COLUMNS).agg(F.sum("n").alias("n"))


def _join_item_values(
    pairs: DataFrame, item_values: DataFrame, prefix: str, how: str = "inner"
) -> DataFrame:
    """Add ``<prefix>_a`` and ``<prefix>_b`` from an (item, value) table; ``inner`` drops pairs with unmatched items."""
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_values.toDF(f"item_{side}", f"{prefix}_{side}"),
            f"item_{side}",
            how,
        )
    return pairs


def add_long_basket_counts(
    short_counts: DataFrame, long_baskets: DataFrame, min_count: int
) -> DataFrame:
    """Add co-occurrences in ``long_baskets`` to the short-basket counts ``n``, for pairs that can reach ``min_count``.

    Uses prefix filtering: each item's ``min_count - 1`` longest baskets are deferred, and candidate pairs are generated
    only from the rest. Two items that share ``min_count`` long baskets are still paired in the shortest of them, and
    any other qualifying pair must occur in a short basket. Candidates are then looked up in the deferred baskets, so
    the cost of a few very large baskets is linear in their row count.

    ``short_counts`` may have multiple rows per pair. It is shuffled once, and only pairs that can still reach
    ``min_count`` are materialized.
    """
    keys = long_baskets.drop("item").columns
    sizes = long_baskets.groupBy(keys).agg(F.count("*").alias("length"))
    items = materialize(
        lookup_join(long_baskets, sizes, keys).select(
            "item", F.struct("length", *keys).alias("basket")
        )
    )
    longest = top_k(items, min_count - 1, [F.desc("basket")], per=["item"]).drop("rank")
    deferred = materialize(
        longest.groupBy("item").agg(
            F.sort_array(F.collect_list("basket")).alias("spared")
        )
    )
    in_prefix = F.isnull("spared") | (F.col("basket") < F.col("spared")[0])
    prefix_items = materialize(
        lookup_join(items, deferred, "item", "left")
        .filter(in_prefix)
        .select("basket", "item")
    )

    def add_pairs(counts: DataFrame, pairs: DataFrame) -> DataFrame:
        return _sum_pair_counts(counts.union(pairs.select(*PAIR_COLUMNS, F.lit(1))))

    candidates = (
        _sum_pair_counts(short_counts)
        if prefix_items.isEmpty()
        else add_pairs(short_counts, _generate_tiled_pairs(prefix_items))
    )
    candidates = _join_item_values(
        candidates, deferred.select("item", F.size("spared")), "n_spared", "left"
    )
    upper_bound = F.expr("n + least(coalesce(n_spared_a, 0), coalesce(n_spared_b, 0))")
    candidates = materialize(
        candidates.filter(upper_bound >= min_count).select(*PAIR_COLUMNS, "n")
    )
    # Every uncounted co-occurrence is in a deferred basket of the item with the lower cutoff (shortest deferred basket).
    a_has_lower_cutoff = F.col("spared_a")[0] <= F.col("spared_b")[0]
    probe_baskets = F.when(a_has_lower_cutoff, F.col("spared_a")).otherwise(
        F.col("spared_b")
    )
    probe_item = (
        F.when(a_has_lower_cutoff, F.col("item_b"))
        .otherwise(F.col("item_a"))
        .alias("item")
    )
    probes = _join_item_values(candidates, deferred, "spared").select(
        *PAIR_COLUMNS, probe_item, F.explode(probe_baskets).alias("basket")
    )
    return add_pairs(candidates, probes.join(items, ["item", "basket"], "left_semi"))


def _generate_tiled_pairs(items: DataFrame) -> DataFrame:
    """Generate item pairs per ``basket`` by hashing items into small blocks and sending each block pair to one task."""
    block_counts = items.groupBy("basket").agg(
        F.ceil(F.count("*") / MAX_BASKET_ROWS.of(items)).alias("n_parts")
    )
    bucketed = lookup_join(items, block_counts, "basket").withColumn(
        "part", F.pmod(F.xxhash64("item"), "n_parts")
    )
    blocks = bucketed.groupBy("basket", "n_parts", "part").agg(
        F.collect_list("item").alias("items")
    )
    replicated = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    tiles = repartition_by_keys(
        replicated.withColumn("tile", F.sort_array(F.array("part", "other"))),
        "basket",
        "tile",
    )
    block_pairs = tiles.groupBy("basket", "tile").agg(
        F.collect_list("items").alias("sides")
    )
    block_pairs = block_pairs.filter("size(sides) = size(array_distinct(tile))")
    exploded = block_pairs.selectExpr(
        "sides[0] AS items",
        "get(sides, 1) AS others",
        "posexplode(sides[0]) AS (place, item)",
    )
    pairs = exploded.select(
        "item",
        F.explode(F.coalesce("others", items_after("items", "place"))).alias("partner"),
    )
    return pairs.select(F.least("item", "partner"), F.greatest("item", "partner")).toDF(
        *PAIR_COLUMNS
    )


def lift(n_baskets: int) -> Column:
    """Compute lift for a ``pair_counts`` row: observed co-occurrences divided by those expected under independence."""
    return (
        F.col("n").cast("double")
        * n_baskets
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )


def find_baskets_containing(baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    """Return the basket keys and ``items`` for each of the distinct ``itemsets`` that a basket fully contains.

    Each itemset is checked only against the baskets that contain its least frequent item.
    """
    keys = list(baskets.keys)
    exploded = itemsets.select(
        F.col("items").alias("wanted"), F.explode("items").alias("item")
    )
    frequency_order = F.struct(F.coalesce("n", F.lit(0)), "item")
    with_counts = lookup_join(exploded, baskets.item_counts, "item", "left")
    rarest_items = materialize(
        with_counts.groupBy("wanted").agg(
            F.min_by("item", frequency_order).alias("item")
        )
    )

    candidates = lookup_join(
        baskets.short.withColumn("item", F.explode("items")), rarest_items, "item"
    )
    matches = candidates.filter(
        F.forall("wanted", lambda item: F.array_contains("items", item))
    ).select(*keys, "wanted")
    if baskets.long is not None:
        required_items = lookup_join(baskets.long, rarest_items, "item").withColumn(
            "item", F.explode("wanted")
        )
        match_counts = (
            required_items.join(baskets.long, [*keys, "item"], "left_semi")
            .groupBy(*keys, "wanted")
            .count()
        )
        matches = matches.union(
            match_counts.filter(F.col("count") == F.size("wanted")).select(
                *keys, "wanted"
            )
        )
    return matches.withColumnRenamed("wanted", "items")
