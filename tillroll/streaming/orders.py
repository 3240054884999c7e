"""Streaming job that builds cleaned order lines from incoming grocery orders and their lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.plans.grocery import MIN_ORDER_LINES, enrich_order_lines
from tillroll.registry import job
from tillroll.sources.schemas import BIGINT, INT, STRING, columns
from tillroll.sources.tables import read_table
from tillroll.sources.versioned import AppendTable, UpsertTable
from tillroll.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
)
from tillroll.workspace import run_concurrently

LINES_SCHEMA = columns(order_id=BIGINT, product_id=BIGINT)
CLEAN_LINES_SCHEMA = columns(
    order_id=BIGINT,
    user_id=BIGINT,
    product_name=STRING,
    order_dow=INT,
    order_hour_of_day=INT,
)
ORDER_DETAIL_COLUMNS = ("user_id", "order_dow", "order_hour_of_day")
# Per-order state: the details and row counts received so far, and the ID of the batch that first emitted its lines.
ORDER_PROGRESS_SCHEMA = columns(
    order_id=BIGINT,
    user_id=BIGINT,
    order_dow=INT,
    order_hour_of_day=INT,
    n_order_rows=BIGINT,
    n_lines=BIGINT,
    released_in=BIGINT,
)


@job
def stream_clean_order_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit each order's cleaned lines exactly once, as soon as its order row and at least two lines have arrived.

    Per-order state tracks line counts rather than the lines themselves. Early lines are buffered as individual rows,
    so no task has to collect a large order.
    """
    products = read_table(spark, input_dir, "grocery_products")
    progress = UpsertTable(
        spark, f"{output_dir}/order_progress", ORDER_PROGRESS_SCHEMA, ["order_id"]
    )
    pending = AppendTable(spark, f"{output_dir}/waiting_lines", LINES_SCHEMA)
    output = AppendTable(spark, f"{output_dir}/released_lines", CLEAN_LINES_SCHEMA)

    def emit_ready_lines(batch: DataFrame, version: int) -> None:
        ready_orders = progress.upsert(
            _compute_updated_progress(batch, progress, version), version
        ).filter("released_in IS NOT NULL")
        new_lines = batch.filter("n_lines = 1").select(*LINES_SCHEMA.names)
        buffered_lines = pending.read(
            before=version,
            only=ready_orders.filter(F.col("released_in") == version).select(
                "order_id"
            ),
        )
        run_concurrently(
            batch.sparkSession,
            lambda: output.append(
                enrich_order_lines(
                    new_lines.union(buffered_lines), ready_orders, products
                ),
                version,
            ),
            lambda: pending.append(
                lookup_join(new_lines, ready_orders, "order_id", "left_anti"), version
            ),
        )

    orders = read_stream(spark, input_dir, "grocery_orders", pace).select(
        "order_id", *ORDER_DETAIL_COLUMNS
    )
    events = orders.withColumn("n_order_rows", F.lit(1)).unionByName(
        read_order_line_stream(spark, input_dir, pace).withColumn("n_lines", F.lit(1)),
        allowMissingColumns=True,
    )
    run_batches(
        events.filter("order_id IS NOT NULL"),
        emit_ready_lines,
        "released_lines",
        output_dir,
        pace,
    )
    return output.read()


def _compute_updated_progress(
    batch: DataFrame, progress: UpsertTable, version: int
) -> DataFrame:
    """Merge ``batch`` with the stored progress of its orders and return the updated rows."""
    previous_progress = progress.read(
        before=version, only=batch.select("order_id").distinct()
    )
    is_ready = (F.sum("n_order_rows") > 0) & (F.sum("n_lines") >= MIN_ORDER_LINES)
    return (
        batch.unionByName(previous_progress, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *(F.max(name).alias(name) for name in ORDER_DETAIL_COLUMNS),
            F.sum("n_order_rows").alias("n_order_rows"),
            F.sum("n_lines").alias("n_lines"),
            F.coalesce(F.max("released_in"), F.when(is_ready, version)).alias(
                "released_in"
            ),
        )
    )


def read_order_line_stream(
    spark: SparkSession, input_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Read the prior and train order line tables as a single stream of order and product IDs."""
    prior_lines = read_stream(spark, input_dir, "order_products_prior", pace)
    return prior_lines.union(
        read_stream(spark, input_dir, "order_products_train", pace)
    ).select(*LINES_SCHEMA.names)
