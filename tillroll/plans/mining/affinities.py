"""Product affinities within orders and purchase transitions between consecutive shopping days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import collect_baskets, lift, pair_counts
from tillroll.operators.itemsets import support_threshold
from tillroll.operators.joins import lookup_join
from tillroll.plans.fashion import (
    CUSTOMER_DAY_KEYS,
    read_article_labels,
    read_purchases,
)
from tillroll.plans.grocery import build_order_baskets, read_order_lines
from tillroll.plans.mining.rules import MIN_BASKETS
from tillroll.registry import job
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, repartition_across_cores


@job
def aisle_affinity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the order co-occurrence count and lift for each pair of grocery aisles."""
    aisle_lookup = read_table(spark, input_dir, "grocery_products").select(
        "product_id", "aisle_id"
    )
    lines = lookup_join(
        read_order_lines(spark, input_dir).select("order_id", "product_id"),
        aisle_lookup,
        "product_id",
    )
    baskets = collect_baskets(lines, ["order_id"], "aisle_id")

    pairs = pair_counts(baskets, min_count=1).withColumnsRenamed(
        {"item_a": "aisle_a", "item_b": "aisle_b"}
    )
    aisles = read_table(spark, input_dir, "grocery_aisles")
    for suffix in "ab":
        pairs = pairs.join(
            aisles.toDF(f"aisle_{suffix}", f"name_{suffix}"), f"aisle_{suffix}", "left"
        )
    return pairs.select(
        "aisle_a", "aisle_b", "name_a", "name_b", "n", lift(baskets.count).alias("lift")
    )


@job
def approx_frequent_pairs(
    spark: SparkSession, input_dir: str, min_support: float = 0.003
) -> DataFrame:
    """Count frequent grocery product pairs as a quick preview before full rule mining.

    Every basket is counted, so ``n_estimate`` is exact. The speedup comes from pairing only frequent products.
    """
    baskets = build_order_baskets(read_order_lines(spark, input_dir))
    pairs = pair_counts(
        baskets, support_threshold(baskets.count, min_support, MIN_BASKETS)
    )
    pair_stats = pairs.select(
        "item_a", "item_b", "n", F.lit(baskets.count).cast("bigint")
    )
    return pair_stats.toDF("product_a", "product_b", "n_estimate", "n_baskets")


@job
def next_purchase_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find which product types customers buy on their next shopping day after buying a given type.

    A step is a pair of consecutive visits. ``probability`` is the fraction of steps from ``from_type`` that lead to
    ``to_type``. A step can lead to several types, so the probabilities may sum to more than 1.
    Types are deduplicated per visit and there is one visit per customer-day, so neither array grows with units sold.
    Transitions are deduplicated within each customer's row, which avoids a distinct count over customer IDs.
    """
    product_types = read_article_labels(spark, input_dir, "product_type_name", "type")
    purchases = lookup_join(
        read_purchases(spark, input_dir), product_types, "article_id"
    )
    visits = purchases.groupBy(*CUSTOMER_DAY_KEYS).agg(
        F.collect_set("type").alias("types")
    )
    histories = visits.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("t_dat_date", "types"))).alias("visits")
    )

    def build_step(visit: Column, index: Column) -> Column:
        prev_visit = F.col("visits")[index]
        gap_days = F.datediff(visit["t_dat_date"], prev_visit["t_dat_date"])
        return F.struct(
            prev_visit["types"].alias("types"),
            visit["types"].alias("next_types"),
            gap_days.alias("gap"),
        )

    steps = F.transform(F.slice("visits", 2, F.size("visits")), build_step)
    sequences = repartition_across_cores(
        materialize(histories.filter("size(visits) > 1").select(steps.alias("steps")))
    )

    # Append a null sentinel to each step's next types. Its row holds the total step count for each from_type.
    to_type = F.explode(F.concat("next_types", F.array(F.lit(None)))).alias("to_type")
    exploded_steps = sequences.select(F.inline("steps")).withColumn(
        "from_type", F.explode("types")
    )
    grouped_steps = exploded_steps.select("gap", "from_type", to_type).groupBy(
        "from_type", "to_type"
    )
    step_stats = grouped_steps.agg(
        F.count("*").alias("n_steps"), F.avg("gap").alias("mean_gap_days")
    )
    probability = F.col("n_steps") / F.max("n_steps").over(
        Window.partitionBy("from_type")
    )

    outgoing_steps = F.filter(
        "steps", lambda step: F.array_contains(step["types"], F.col("from_type"))
    )
    distinct_to_type = F.explode(
        F.array_distinct(F.flatten(outgoing_steps["next_types"]))
    ).alias("to_type")
    from_types = sequences.withColumn(
        "from_type", F.explode(F.array_distinct(F.flatten("steps.types")))
    )
    customer_counts = (
        from_types.select("from_type", distinct_to_type)
        .groupBy("from_type", "to_type")
        .agg(F.count("*").alias("n_customers"))
    )

    transitions = step_stats.withColumn("probability", probability).join(
        customer_counts, ["from_type", "to_type"]
    )
    return transitions.select(
        "from_type", "to_type", "n_steps", "n_customers", "probability", "mean_gap_days"
    )
