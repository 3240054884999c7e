"""Grocery table readers and transformations shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.baskets import Baskets, collect_baskets
from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import read_table

MIN_ORDER_LINES = 2


def read_order_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and union the prior and holdout order lines, keeping duplicates."""
    prior_lines = read_table(spark, input_dir, "order_products_prior")
    return prior_lines.unionByName(read_table(spark, input_dir, "order_products_train"))


def compute_order_sizes(lines: DataFrame) -> DataFrame:
    """Count lines per non-null ``order_id`` as ``num_items``, including duplicates and lines with a null product."""
    return (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("num_items"))
    )


def find_multi_item_orders(
    lines: DataFrame, min_lines: int = MIN_ORDER_LINES
) -> DataFrame:
    """Return the IDs of orders with at least ``min_lines`` lines, for co-purchase analysis."""
    return (
        compute_order_sizes(lines)
        .filter(F.col("num_items") >= min_lines)
        .select("order_id")
    )


def enrich_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the user, product name and order time to each line. Lines with no matching order or product are dropped."""
    order_details = orders.select(
        "order_id", "user_id", "order_dow", "order_hour_of_day"
    )
    lines_with_orders = lookup_join(
        lines.select("order_id", "product_id"), order_details, "order_id"
    )
    enriched = lookup_join(
        lines_with_orders, products.select("product_id", "product_name"), "product_id"
    )
    return enriched.select(
        "order_id", "user_id", "product_name", "order_dow", "order_hour_of_day"
    )


def get_user_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``user_id``, ``order_id``, ``order_number`` and ``product_id`` for lines with a user and a product."""
    user_orders = orders.select("order_id", "user_id", "order_number").dropna(
        subset="user_id"
    )
    return lookup_join(
        lines.select("order_id", "product_id").dropna(), user_orders, "order_id"
    )


def shopper_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct ``(user_id, product_id)`` pairs across all orders."""
    lines = get_user_order_lines(
        read_order_lines(spark, input_dir),
        read_table(spark, input_dir, "grocery_orders"),
    )
    return lines.select("user_id", "product_id").distinct()


def build_order_baskets(lines: DataFrame, min_items: int = 2) -> Baskets:
    """Build a basket of distinct products per order, keeping baskets with at least ``min_items`` products."""
    return collect_baskets(lines, ["order_id"], "product_id", min_items)
