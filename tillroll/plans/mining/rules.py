"""Frequent itemset and association rule mining, with bundling, cart recommendation and validation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import itemsets
from tillroll.operators.baskets import Baskets, find_baskets_containing
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import top_k
from tillroll.plans.fashion import build_daily_baskets, read_purchases
from tillroll.plans.grocery import build_order_baskets, read_order_lines
from tillroll.registry import job
from tillroll.sources.storage import write_parquet
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, resolve_output_folder, run_concurrently

# The fashion catalogue is long-tailed, so it needs a lower minimum support than grocery.
GROCERY_SUPPORT, FASHION_SUPPORT = 0.002, 0.0002
MIN_BASKETS = 10
MIN_CONFIDENCE = 0.1


@job
def frequent_itemsets(
    spark: SparkSession, input_dir: str, min_support: float = GROCERY_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of any size from grocery orders."""
    baskets = build_order_baskets(read_order_lines(spark, input_dir))
    return _mine_frequent_itemsets(baskets, min_support).select(
        "items",
        F.size("items").alias("n_items"),
        "freq",
        (F.col("freq") / baskets.count).alias("support"),
    )


@job
def association_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_support: float = GROCERY_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules from grocery orders and write them with their support, confidence and lift."""
    rules = _mine_grocery_rules(
        read_order_lines(spark, input_dir), min_support, min_confidence
    )
    return write_parquet(
        rules, f"{resolve_output_folder(spark, output_dir)}/grocery_rules"
    )


@job
def fashion_association_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_support: float = FASHION_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Write the frequent itemsets and association rules mined from customer-day baskets, and return the rules."""
    folder = resolve_output_folder(spark, output_dir)
    baskets = build_daily_baskets(read_purchases(spark, input_dir))
    itemsets_df = write_parquet(
        _mine_frequent_itemsets(baskets, min_support), f"{folder}/fashion_itemsets"
    )
    return write_parquet(
        itemsets.association_rules(itemsets_df, baskets.count, min_confidence),
        f"{folder}/fashion_rules",
    )


@job
def maximal_bundles(
    spark: SparkSession, input_dir: str, min_support: float = FASHION_SUPPORT
) -> DataFrame:
    """Find maximal frequent itemsets to sell as outfit bundles, with their basket and distinct customer counts."""
    baskets = build_daily_baskets(read_purchases(spark, input_dir))
    bundles = materialize(
        itemsets.maximal_itemsets(_mine_frequent_itemsets(baskets, min_support)).filter(
            "size(items) >= 2"
        )
    )
    return (
        find_baskets_containing(baskets, bundles)
        .groupBy("items", F.size("items").alias("n_items"))
        .agg(
            F.count("*").alias("freq"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )


@job
def cart_suggestions(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Recommend up to ``k`` products per holdout cart, ranked by the confidence of rules mined from prior orders.

    A rule fires when a cart contains its full antecedent but not its consequent. Single-product carts are included.
    """
    holdout_lines = read_table(spark, input_dir, "order_products_train")
    rules, carts = _build_prior_rules_and_baskets(
        spark, input_dir, holdout_lines, min_items=1
    )
    matches = find_baskets_containing(
        carts, rules.select(F.col("antecedent").alias("items")).distinct()
    )
    rule_lookup = rules.select(
        F.col("antecedent").alias("items"),
        F.col("consequent").alias("product_id"),
        "confidence",
    )

    line_keys = ["order_id", "product_id"]
    candidates = (
        lookup_join(matches, rule_lookup, "items")
        .groupBy(*line_keys)
        .agg(F.max("confidence").alias("confidence"))
    )
    suggestions = candidates.join(
        holdout_lines.select(*line_keys).distinct(), line_keys, "left_anti"
    )
    ranked = top_k(
        suggestions, k, [F.desc("confidence"), "product_id"], per=["order_id"]
    )
    return ranked.select("order_id", "rank", "product_id", "confidence")


@job
def validate_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate rules mined from prior orders on the holdout set, reporting match counts and holdout confidence.

    A holdout confidence far below the mined confidence indicates a spurious or stale rule.
    """
    holdout_lines = read_table(spark, input_dir, "order_products_train")
    rules, holdout_baskets = _build_prior_rules_and_baskets(
        spark, input_dir, holdout_lines, min_items=2
    )
    rules = rules.withColumn(
        "whole", F.sort_array(F.array_append("antecedent", F.col("consequent")))
    )
    rule_itemsets = rules.select(
        F.explode(F.array("antecedent", "whole")).alias("items")
    ).distinct()
    itemset_counts = materialize(
        find_baskets_containing(holdout_baskets, rule_itemsets).groupBy("items").count()
    )

    rule_stats = lookup_join(
        rules, itemset_counts.toDF("antecedent", "n_fired"), "antecedent", "left"
    )
    rule_stats = lookup_join(
        rule_stats, itemset_counts.toDF("whole", "n_confirmed"), "whole", "left"
    )
    return rule_stats.fillna(0, ["n_fired", "n_confirmed"]).select(
        "antecedent",
        "consequent",
        "confidence",
        "n_fired",
        "n_confirmed",
        F.try_divide("n_confirmed", "n_fired").alias("holdout_confidence"),
    )


def _mine_frequent_itemsets(baskets: Baskets, min_support: float) -> DataFrame:
    return itemsets.frequent_itemsets(
        baskets, itemsets.support_threshold(baskets.count, min_support, MIN_BASKETS)
    )


def _mine_grocery_rules(
    lines: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    baskets = build_order_baskets(lines)
    return itemsets.association_rules(
        _mine_frequent_itemsets(baskets, min_support), baskets.count, min_confidence
    )


def _build_prior_rules_and_baskets(
    spark: SparkSession, input_dir: str, holdout_lines: DataFrame, min_items: int
) -> list[DataFrame | Baskets]:
    """Concurrently mine rules from prior orders and build baskets from ``holdout_lines``."""
    prior_lines = read_table(spark, input_dir, "order_products_prior")
    return run_concurrently(
        spark,
        lambda: materialize(
            _mine_grocery_rules(prior_lines, GROCERY_SUPPORT, MIN_CONFIDENCE)
        ),
        lambda: build_order_baskets(holdout_lines, min_items),
    )
