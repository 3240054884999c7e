"""Grocery demand by product, category, time and order."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import apply_with_skew_handling, lookup_join
from tillroll.operators.ordering import running_total
from tillroll.plans.grocery import (
    MIN_ORDER_LINES,
    find_multi_item_orders,
    read_order_lines,
    compute_order_sizes,
)
from tillroll.plans.reports.order_report import compute_product_demand, top_products
from tillroll.registry import job
from tillroll.sources.storage import create_small_df
from tillroll.sources.tables import read_table

WEEKDAYS, HOURS = range(7), range(24)


@job
def top_products_multi_item(
    spark: SparkSession, input_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by line count in orders with at least two lines."""
    lines = read_order_lines(spark, input_dir).select("order_id", "product_id")
    multi_item_lines = lookup_join(
        lines, find_multi_item_orders(lines), "order_id", "left_semi"
    )
    demand = multi_item_lines.groupBy("product_id").agg(F.count("*").alias("n_lines"))
    return top_products(demand, read_table(spark, input_dir, "grocery_products"), k)


@job
def product_reorder_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute demand, reorder rate and mean cart position for every sold or catalogued product."""
    demand = compute_product_demand(
        read_order_lines(spark, input_dir).filter("product_id IS NOT NULL")
    )
    catalogue = read_table(spark, input_dir, "grocery_products").withColumn(
        "catalogued", F.lit(True)
    )
    products = catalogue.join(demand, "product_id", "full")
    return products.fillna(
        {"catalogued": False, "n_lines": 0, "n_first": 0, "n_repeat": 0}
    ).select(
        "product_id",
        "catalogued",
        "product_name",
        "n_lines",
        "n_first",
        "n_repeat",
        F.try_divide("n_repeat", F.col("n_first") + F.col("n_repeat")).alias(
            "reorder_rate"
        ),
        "mean_cart_position",
    )


@job
def category_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up line and order counts by aisle, department and grand total, ranked within each level.

    Lines with no catalogue match are grouped under a null aisle and department, so every level sums to the total line count.
    """
    product_categories = read_table(spark, input_dir, "grocery_products").drop(
        "product_name"
    )
    lines = lookup_join(
        read_order_lines(spark, input_dir).select("order_id", "product_id"),
        product_categories,
        "product_id",
        "left",
    )
    level = F.when(F.grouping("department_id") == 1, "total").when(
        F.grouping("aisle_id") == 1, "department"
    )
    totals = lines.rollup("department_id", "aisle_id").agg(
        level.otherwise("aisle").alias("level"),
        F.count("*").alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    # Ensure the grand total row exists, since rollup omits it for empty input.
    total_row = create_small_df(spark, [("total",)], "level string")
    totals = totals.join(total_row, "level", "full").fillna(0, ["n_lines", "n_orders"])

    enriched_totals = totals.join(
        read_table(spark, input_dir, "grocery_departments"), "department_id", "left"
    )
    enriched_totals = enriched_totals.join(
        read_table(spark, input_dir, "grocery_aisles"), "aisle_id", "left"
    )
    level_window = Window.partitionBy("level")
    return enriched_totals.select(
        "level",
        "department_id",
        "aisle_id",
        "department",
        "aisle",
        "n_lines",
        "n_orders",
        F.try_divide("n_lines", F.sum("n_lines").over(level_window)).alias("share"),
        F.rank().over(level_window.orderBy(F.desc("n_lines"))).alias("rank"),
    )


@job
def weekday_hour_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders, users and lines for each of the 168 hours of the week. Weekday 0 is Sunday."""
    time_keys = ["order_dow", "order_hour_of_day"]
    orders = _with_order_sizes(
        read_table(spark, input_dir, "grocery_orders"),
        read_order_lines(spark, input_dir),
    )
    demand = orders.groupBy(*time_keys).agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("num_items").alias("n_lines"),
    )
    time_spine = create_small_df(
        spark, product(WEEKDAYS, HOURS), "order_dow int, order_hour_of_day int"
    )
    hourly_demand = time_spine.join(demand, time_keys, "left").fillna(0)
    return hourly_demand.withColumn(
        "order_share",
        F.try_divide("n_orders", F.sum("n_orders").over(Window.partitionBy())),
    )


@job
def order_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order with its reorder gap (0 if missing), size and days since the user's first order.

    A user's orders with the same order number share one ``days_since_first``. It is null if the user or number is null.
    """
    sequence_keys = ["user_id", "order_number"]
    gap_col = "days_since_prior_order"
    elapsed_col = "days_since_first"

    def add_elapsed_days(orders: DataFrame) -> DataFrame:
        cumulative_days = F.sum(gap_col).over(
            Window.partitionBy("user_id").orderBy(F.asc_nulls_last("order_number"))
        )
        return orders.withColumn(
            elapsed_col,
            F.when(
                F.isnotnull("user_id") & F.isnotnull("order_number"), cumulative_days
            ),
        )

    def add_elapsed_days_for_hot_keys(orders: DataFrame) -> DataFrame:
        gaps = (
            orders.dropna(subset=sequence_keys)
            .groupBy(*sequence_keys)
            .agg(F.sum(gap_col).alias(gap_col))
        )
        totals = running_total(
            gaps, gap_col, "order_number", elapsed_col, per=["user_id"]
        )
        return lookup_join(orders, totals.drop(gap_col), sequence_keys, "left")

    gap_or_zero = F.coalesce(gap_col, F.lit(0.0)).alias(gap_col)
    orders = read_table(spark, input_dir, "grocery_orders").select(
        "order_id", *sequence_keys, gap_or_zero
    )
    timeline = apply_with_skew_handling(
        orders,
        ["user_id"],
        ordinary=add_elapsed_days,
        hot=add_elapsed_days_for_hot_keys,
    )
    timeline_with_sizes = _with_order_sizes(
        timeline, read_order_lines(spark, input_dir)
    )
    return timeline_with_sizes.withColumn(
        "multi_item", F.col("num_items") >= MIN_ORDER_LINES
    )


@job
def order_size_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders by size, with the cumulative shares of orders and lines that a higher minimum size would filter out."""
    size_counts = (
        compute_order_sizes(read_order_lines(spark, input_dir))
        .groupBy("num_items")
        .agg(F.count("*").alias("n_orders"))
    )
    # An unpartitioned window is safe here: L lines produce fewer than sqrt(2L) distinct order sizes.
    cumulative_window = Window.orderBy("num_items")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    order_count = F.sum("n_orders")
    line_count = F.sum(F.col("n_orders") * F.col("num_items"))
    return size_counts.withColumns(
        {
            "cumulative_order_share": order_count.over(cumulative_window)
            / order_count.over(full_window),
            "cumulative_line_share": line_count.over(cumulative_window)
            / line_count.over(full_window),
        }
    )


def _with_order_sizes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return orders.join(compute_order_sizes(lines), "order_id", "left").fillna(
        {"num_items": 0}
    )
