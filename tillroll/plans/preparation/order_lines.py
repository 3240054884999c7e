"""Export cleaned grocery order lines as the input to basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.grocery import (
    enrich_order_lines,
    find_multi_item_orders,
    read_order_lines,
)
from tillroll.registry import job
from tillroll.sources.csv import write_csv
from tillroll.sources.tables import read_table
from tillroll.workspace import resolve_output_folder


@job
def clean_order_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_files: int | None = None,
) -> DataFrame:
    """Export the lines of multi-item orders as CSV, enriched with user, product name and order time.

    Order size is computed before any lookup join, so lines with no catalogue match still count towards it. The output
    is a directory, with exactly ``n_files`` evenly sized files if specified. Returns the exported rows.
    """
    lines = read_order_lines(spark, input_dir)
    orders = read_table(spark, input_dir, "grocery_orders").join(
        find_multi_item_orders(lines), "order_id", "left_semi"
    )
    products = read_table(spark, input_dir, "grocery_products")
    enriched_lines = enrich_order_lines(lines, orders, products)
    if n_files:
        enriched_lines = enriched_lines.repartition(n_files)
    has_line_breaks = not products.filter(
        F.col("product_name").rlike(r"[\r\n]")
    ).isEmpty()
    return write_csv(
        enriched_lines,
        f"{resolve_output_folder(spark, output_dir)}/cleaned_order_lines",
        has_line_breaks,
    )
