"""Predict which previously purchased grocery products each user will buy in their next order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.regression import fit_probability_expression
from tillroll.plans.grocery import get_user_order_lines
from tillroll.registry import job
from tillroll.sources.tables import read_table
from tillroll.workspace import map_concurrently, materialize

USER_PRODUCT_KEYS = ["user_id", "product_id"]
# Model features, as SQL expressions over the aggregated user-product purchase history.
FEATURES = (
    "n_orders / user_orders",
    "ln(n_orders)",
    "ln(user_orders)",
    "ln(1 + coalesce(user_last - last, 0))",
    "least(n_orders / coalesce(user_last - first + 1, user_orders), 1)",
    "ln(user_lines / user_orders)",
    "(product_repeaters + 1) / (product_buyers + 3)",
    "ln(product_buyers)",
)


@job
def predict_reorders(
    spark: SparkSession, input_dir: str, n_folds: int = 4
) -> DataFrame:
    """Predict the probability that each previously purchased product appears in the user's next order.

    Features use prior orders only. Users are hashed into folds, and each fold is scored by a logistic regression
    trained on the other folds, so a user's held-out lines never leak into their own predictions.
    """
    orders = read_table(spark, input_dir, "grocery_orders")
    purchase_history = _aggregate_purchase_history(
        get_user_order_lines(
            read_table(spark, input_dir, "order_products_prior"), orders
        )
    )
    next_orders = orders.filter(F.col("eval_set") == "train")
    next_order_lines = get_user_order_lines(
        read_table(spark, input_dir, "order_products_train"), next_orders
    )

    labelled_df = purchase_history.join(
        next_order_lines.select(
            *USER_PRODUCT_KEYS, F.lit(1).alias("bought")
        ).distinct(),
        USER_PRODUCT_KEYS,
        "left",
    )
    returning_users = next_orders.select("user_id", F.lit(0).alias("passed")).distinct()
    labelled_df = lookup_join(labelled_df, returning_users, "user_id", "left")
    examples = materialize(
        labelled_df.select(
            *USER_PRODUCT_KEYS,
            "n_orders",
            F.coalesce("bought", "passed").alias("label"),
            F.array(*map(F.expr, FEATURES)).alias("features"),
            F.pmod(F.xxhash64("user_id"), F.lit(n_folds)).alias("fold"),
        )
    )

    def fit_fold(fold: int) -> Column:
        training_examples = examples.filter(
            (F.col("fold") != fold) & F.isnotnull("label")
        )
        return F.when(
            F.col("fold") == fold, fit_probability_expression(training_examples)
        )

    probability = F.coalesce(*map_concurrently(spark, fit_fold, range(n_folds)))
    return examples.select(
        *USER_PRODUCT_KEYS, "n_orders", "label", probability.alias("probability")
    )


def _aggregate_purchase_history(lines: DataFrame) -> DataFrame:
    """Compute order frequency and recency per user and product, joined with user-level and product-level totals."""
    lines = materialize(
        lines.withColumn(
            "order_number", F.col("order_number").cast("bigint")
        ).distinct()
    )
    user_product_stats = lines.groupBy(*USER_PRODUCT_KEYS).agg(
        F.count("*").alias("n_orders"),
        F.min("order_number").alias("first"),
        F.max("order_number").alias("last"),
    )
    user_stats = lines.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("user_orders"),
        F.count("*").alias("user_lines"),
        F.max("order_number").alias("user_last"),
    )
    user_product_stats, user_stats = map_concurrently(
        lines.sparkSession, materialize, [user_product_stats, user_stats]
    )
    product_stats = user_product_stats.groupBy("product_id").agg(
        F.count("*").alias("product_buyers"),
        F.count_if(F.col("n_orders") > 1).alias("product_repeaters"),
    )
    return lookup_join(
        lookup_join(user_product_stats, user_stats, "user_id"),
        product_stats,
        "product_id",
    )
