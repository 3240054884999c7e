"""Mine frequent itemsets of any size and their association rules.

Uses pattern growth (Han, Pei and Yin, 2000), storing each conditional database as DataFrame rows instead of a tree
in one task's memory. This distributes very frequent items and very long baskets across the cluster like other rows.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import Baskets, items_after, pair_counts
from tillroll.operators.joins import lookup_join
from tillroll.workspace import materialize, release_materialized


def support_threshold(n_baskets: int, min_support: float, min_count: int) -> int:
    """Return the basket count that meets both minimums. Support is parsed as an exact decimal, so 7% of 100 is 7."""
    return max(min_count, math.ceil(Fraction(str(min_support)) * n_baskets))


def frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return ``items`` (sorted ascending) and ``freq`` for every itemset in at least ``min_count`` baskets."""
    singletons = baskets.item_counts.filter(F.col("n") >= min_count)
    pairs = materialize(pair_counts(baskets, min_count))
    levels = [
        singletons.select(F.array("item"), "n"),
        pairs.select(F.array("item_a", "item_b"), "n"),
    ]

    conditional_dbs = _build_conditional_databases(baskets, pairs)
    while True:
        extended_dbs = _extend_prefixes(conditional_dbs)
        candidates = extended_dbs.select(
            "prefix", F.explode("tail").alias("item"), "weight"
        )
        counts = candidates.groupBy("prefix", "item").agg(F.sum("weight").alias("n"))
        frequent = materialize(counts.filter(F.col("n") >= min_count))
        levels.append(
            frequent.select(F.sort_array(F.array_append("prefix", F.col("item"))), "n")
        )
        if len(frequent.take(2)) < 2:
            release_materialized(conditional_dbs)
            return reduce(DataFrame.union, levels).toDF("items", "freq")
        previous_dbs = conditional_dbs
        conditional_dbs = _prune_infrequent_items(extended_dbs, frequent)
        release_materialized(previous_dbs)


def _build_conditional_databases(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Build each item's conditional database as rows of ``prefix``, ``tail`` and ``weight``.

    ``weight`` counts the baskets with that prefix and sorted tail. Each tail item forms a frequent itemset with the
    prefix. Itemsets are extended from their least frequent item, so the most frequent items have the shortest tails.
    """
    a_is_rarer = F.col("n_a") <= F.col("n_b")
    ordered_pairs = pairs.select(
        F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b")).alias("item"),
        F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a")).alias("partner"),
    )
    sorted_partners = F.sort_array(F.collect_list("partner"))
    partners = (
        ordered_pairs.groupBy("item")
        .agg(sorted_partners.alias("partners"))
        .filter(F.size("partners") >= 2)
    )

    basket_items = baskets.short.select("items", F.explode("items").alias("item"))
    tails = lookup_join(basket_items, partners, "item").select(
        "item", F.array_intersect("partners", "items").alias("tail")
    )
    if baskets.long is not None:
        partner_items = baskets.long.withColumnRenamed("item", "partner")
        cooccurrences = lookup_join(baskets.long, ordered_pairs, "item").join(
            partner_items, [*baskets.keys, "partner"], "left_semi"
        )
        tails = tails.union(
            cooccurrences.groupBy(*baskets.keys, "item")
            .agg(sorted_partners.alias("tail"))
            .select("item", "tail")
        )
    return _merged(
        tails.select(F.array("item").alias("prefix"), "tail", F.lit(1).alias("weight"))
    )


def _extend_prefixes(conditional_dbs: DataFrame) -> DataFrame:
    """Emit one row per tail item, appending it to the prefix and keeping the items after it as the new tail."""
    return conditional_dbs.select(
        "*", F.posexplode("tail").alias("place", "item")
    ).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        items_after("tail", "place").alias("tail"),
        "weight",
    )


def _prune_infrequent_items(
    conditional_dbs: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Filter each tail to the items that form a frequent itemset with its prefix."""
    extensions = frequent.groupBy("prefix").agg(
        F.collect_list("item").alias("extensions")
    )
    joined = lookup_join(
        conditional_dbs.filter(F.size("tail") >= 2), extensions, "prefix"
    )
    return _merged(joined.withColumn("tail", F.array_intersect("tail", "extensions")))


def _merged(conditional_dbs: DataFrame) -> DataFrame:
    """Materialize the rows that can still be extended, summing the weights of duplicates."""
    extendable = conditional_dbs.filter(F.size("tail") >= 2)
    return materialize(
        extendable.groupBy("prefix", "tail").agg(F.sum("weight").alias("weight"))
    )


def _generate_candidate_rules(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of two or more items, with each item as ``consequent`` and the rest as ``antecedent``."""
    exploded = itemsets.filter(F.size("items") >= 2).withColumn(
        "consequent", F.explode("items")
    )
    return exploded.withColumn(
        "antecedent", F.array_remove("items", F.col("consequent"))
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Return single-consequent association rules with ``freq``, ``support``, ``confidence`` and ``lift``."""
    singletons = itemsets.filter(F.size("items") == 1).select(F.col("items")[0], "freq")
    rules = lookup_join(
        _generate_candidate_rules(itemsets),
        itemsets.toDF("antecedent", "n_antecedent"),
        "antecedent",
    )
    rules = lookup_join(
        rules, singletons.toDF("consequent", "n_consequent"), "consequent"
    )
    confidence = F.col("freq") / F.col("n_antecedent")
    return rules.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "freq",
        (F.col("freq") / n_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * n_baskets / F.col("n_consequent")).alias("lift"),
    )


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets with no frequent superset. Checking supersets with one extra item is sufficient."""
    non_maximal = (
        _generate_candidate_rules(itemsets)
        .select(F.col("antecedent").alias("items"))
        .distinct()
    )
    return itemsets.join(non_maximal, "items", "left_anti")
