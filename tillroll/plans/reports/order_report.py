"""Build the six summary tables for the grocery overview charts."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.ordering import top_k
from tillroll.plans.grocery import read_order_lines
from tillroll.registry import job
from tillroll.sources.schemas import BIGINT, DOUBLE, STRING, columns
from tillroll.sources.storage import write_parquet
from tillroll.sources.tables import read_table
from tillroll.workspace import map_concurrently, materialize, resolve_output_folder

log = logging.getLogger(__name__)

COMBINED_REPORT_SCHEMA = columns(
    section=STRING, item=BIGINT, gap_days=DOUBLE, label=STRING, n=BIGINT, pct=DOUBLE
)
COMBINED_COLUMN_MAPPING = {
    **dict.fromkeys(
        ["product_id", "order_hour_of_day", "order_dow", "aisle_id", "reordered"],
        "item",
    ),
    **dict.fromkeys(["n_lines", "n_orders"], "n"),
    "days_since_prior_order": "gap_days",
    "product_name": "label",
}


@job
def order_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write six tables: top products, order hours, weekdays, reorder gaps, top aisles and reorder share.

    Lines and orders are each scanned once to build small aggregates shared by all sections. The raw tables are used, so
    single-line orders are included. Returns the union of all six tables, with a ``section`` column identifying each.
    """
    folder = resolve_output_folder(spark, output_dir)
    products = read_table(spark, input_dir, "grocery_products")
    lines = read_order_lines(spark, input_dir)
    orders = read_table(spark, input_dir, "grocery_orders")
    demand, order_counts = map_concurrently(
        spark,
        materialize,
        [compute_product_demand(lines), count_orders_by_time(orders)],
    )
    log.info("Read %d order lines", demand.agg(sum_or_zero("n_lines")).first()[0])

    sections = {
        "top_products": top_products(demand, products).drop("rank"),
        "hours": sum_orders_by(order_counts, "order_hour_of_day"),
        "weekdays": sum_orders_by(order_counts, "order_dow"),
        "gaps": compute_reorder_gap_histogram(order_counts),
        "top_aisles": top_aisles(demand, products),
        "reordered": compute_reorder_share(demand),
    }

    def write_section(section: str) -> DataFrame:
        written_df = write_parquet(
            sections[section], f"{folder}/order_report/{section}"
        )
        return (
            written_df.withColumnsRenamed(COMBINED_COLUMN_MAPPING)
            .withColumn("section", F.lit(section))
            .to(COMBINED_REPORT_SCHEMA)
        )

    return reduce(DataFrame.union, map_concurrently(spark, write_section, sections))


def compute_product_demand(lines: DataFrame) -> DataFrame:
    """Compute line, first-purchase and reorder counts and mean cart position per ``product_id``, including null."""
    return lines.groupBy("product_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("reordered") == 0).alias("n_first"),
        F.count_if(F.col("reordered") == 1).alias("n_repeat"),
        F.avg("add_to_cart_order").alias("mean_cart_position"),
    )


def count_orders_by_time(orders: DataFrame) -> DataFrame:
    """Count orders by weekday, hour and reorder gap."""
    grouped_orders = orders.groupBy(
        "order_dow", "order_hour_of_day", "days_since_prior_order"
    )
    return grouped_orders.agg(F.count("*").alias("n_orders"))


def sum_orders_by(order_counts: DataFrame, column: str) -> DataFrame:
    """Sum ``n_orders`` from ``count_orders_by_time`` for each non-null value of ``column``."""
    return (
        order_counts.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.sum("n_orders").alias("n_orders"))
    )


def compute_reorder_gap_histogram(
    order_counts: DataFrame, n_gaps: int = 30
) -> DataFrame:
    """Return order counts for the ``n_gaps`` shortest gaps between a user's orders."""
    return (
        sum_orders_by(order_counts, "days_since_prior_order")
        .orderBy("days_since_prior_order")
        .limit(n_gaps)
    )


def _get_best_sellers(demand: DataFrame, k: int) -> DataFrame:
    return top_k(
        demand.filter("product_id IS NOT NULL"), k, [F.desc("n_lines"), "product_id"]
    )


def top_products(demand: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by line count, with names. Uncatalogued ones are dropped after ranking, leaving gaps."""
    return (
        _get_best_sellers(demand, k)
        .join(products, "product_id")
        .select("rank", "product_id", "product_name", "n_lines")
    )


def top_aisles(
    demand: DataFrame, products: DataFrame, n_products: int | None = 100, k: int = 10
) -> DataFrame:
    """Return the top ``k`` aisles by line count over the ``n_products`` best sellers, or over all products if ``None``."""
    selected_demand = (
        demand if n_products is None else _get_best_sellers(demand, n_products)
    )
    demand_with_aisle = selected_demand.join(products, "product_id").filter(
        "aisle_id IS NOT NULL"
    )
    totals = demand_with_aisle.groupBy("aisle_id").agg(
        F.sum("n_lines").alias("n_lines")
    )
    return totals.orderBy(F.desc("n_lines"), "aisle_id").limit(k)


def compute_reorder_share(demand: DataFrame) -> DataFrame:
    """Return one row each for first purchases and reorders, with the line count and percentage of their combined total."""
    counts = demand.agg(
        F.array(sum_or_zero("n_first"), sum_or_zero("n_repeat")).alias("counts")
    )
    counts_by_flag = counts.select(
        F.posexplode("counts").alias("reordered", "n_lines"), "counts"
    )
    return counts_by_flag.withColumn(
        "pct", F.expr("try_divide(100 * n_lines, counts[0] + counts[1])")
    ).drop("counts")
