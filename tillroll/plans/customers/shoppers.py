"""Grocery shopper profiles and shopper similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.similar_sets import similar_pairs
from tillroll.plans.grocery import read_order_lines, shopper_products
from tillroll.registry import job
from tillroll.sources.tables import read_table


@job
def shopper_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each shopper's order cadence, basket size, distinct products and reorder rate.

    Null order intervals, out-of-range hours and invalid reorder flags are ignored. Metrics with no valid data are null.
    """
    reordered = F.col("reordered")
    hour = F.col("order_hour_of_day")
    order_stats = (
        read_order_lines(spark, input_dir)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(reordered == 1).alias("n_repeats"),
            F.count_if(reordered.isin(0, 1)).alias("n_flagged"),
        )
    )
    orders = read_table(spark, input_dir, "grocery_orders").filter(
        "user_id IS NOT NULL"
    )
    shopper_stats = (
        orders.join(order_stats, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.avg("days_since_prior_order").alias("mean_gap_days"),
            F.mode(F.when(hour.between(0, 23), hour), deterministic=True).alias(
                "usual_hour"
            ),
            sum_or_zero("n_lines").alias("n_lines"),
            F.avg("n_lines").alias("mean_basket_size"),
            F.try_divide(F.sum("n_repeats"), F.sum("n_flagged")).alias("reorder_rate"),
        )
    )
    product_counts = (
        shopper_products(spark, input_dir)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_products"))
    )
    profiles = shopper_stats.join(product_counts, "user_id", "left").fillna(
        {"n_products": 0}
    )
    return profiles.select(
        *shopper_stats.columns[:-2], "n_products", *shopper_stats.columns[-2:]
    )


@job
def similar_shoppers(
    spark: SparkSession, input_dir: str, min_jaccard: float = 0.4
) -> DataFrame:
    """Find pairs of shoppers with similar product sets, using MinHash LSH to avoid an all-pairs comparison.

    Returned similarities are exact. The false negative rate for pairs right at ``min_jaccard`` is about 2%.
    """
    pairs = similar_pairs(shopper_products(spark, input_dir), min_jaccard)
    return pairs.toDF("user_a", "user_b", "n_shared", "jaccard")
