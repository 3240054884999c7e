"""Streaming jobs that maintain tables derived from fashion transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.parsing import parse_date
from tillroll.operators.baskets import collect_bags
from tillroll.plans.fashion import (
    read_article_labels,
    clean_columns,
    filter_valid_dates,
    with_label,
)
from tillroll.registry import job
from tillroll.sources.schemas import BIGINT, DOUBLE, STRING, columns
from tillroll.sources.storage import read_parquet
from tillroll.sources.versioned import UpsertTable
from tillroll.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
    run_queries,
)
from tillroll.workspace import fits_broadcast, materialize

BASKETS_SCHEMA = columns(
    customer_id=STRING, t_dat_date=DateType(), items=ArrayType(STRING)
)
SALES_WINDOWS_SCHEMA = columns(
    window_start=DateType(), product_group=STRING, units=BIGINT, revenue=DOUBLE
)
WINDOW_DAYS = 7


@job
def stream_clean_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid transactions to a clean table and invalid ones, with their raw values, to a quarantine table.

    Returns the rows of both tables in the cleaned schema, with a ``status`` column.
    """
    status = (
        F.when(parse_date("t_dat").isNull(), "bad_date")
        .when(F.isnull("customer_id"), "no_customer")
        .when(F.isnull("article_id"), "no_article")
        .otherwise("clean")
    )
    transactions = read_stream(
        spark, input_dir, "fashion_transactions", pace
    ).withColumn("status", status)
    tables = {
        "clean_transactions": transactions.filter("status = 'clean'").select(
            *clean_columns()
        ),
        "quarantined_transactions": transactions.filter("status != 'clean'"),
    }
    sinks = {
        name: df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
        for name, df in tables.items()
    }
    run_queries(sinks, output_dir, pace)

    clean, quarantined = (
        read_parquet(spark, f"{output_dir}/{name}", df.schema)
        for name, df in tables.items()
    )
    return clean.withColumn("status", F.lit("clean")).union(
        quarantined.select(*clean_columns(), "status")
    )


@job
def stream_baskets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one basket per customer and day, merging late-arriving rows into existing baskets.

    Single-item baskets are stored because more items may arrive, but only baskets of two or more are returned.
    """
    table = UpsertTable(
        spark, f"{output_dir}/baskets", BASKETS_SCHEMA, ["t_dat_date", "customer_id"]
    )

    def upsert_baskets(batch: DataFrame, version: int) -> None:
        batch_baskets = collect_bags(batch, table.keys, "article_id")
        # If the keys are too large to broadcast, filter by date only: shuffling them would duplicate the join below.
        filter_keys = (
            batch.select(*table.keys)
            if fits_broadcast(batch)
            else batch.select("t_dat_date")
        )
        existing_baskets = table.read(before=version, only=filter_keys.distinct())
        joined = batch_baskets.join(
            existing_baskets.withColumnRenamed("items", "earlier"), table.keys, "left"
        )
        merged_items = F.sort_array(F.concat("items", F.coalesce("earlier", F.array())))
        table.upsert(joined.withColumn("items", merged_items), version)

    stream = read_stream(spark, input_dir, "fashion_transactions", pace)
    run_batches(
        stream.select(*clean_columns()).drop("price").dropna(),
        upsert_baskets,
        "baskets",
        output_dir,
        pace,
    )
    return table.read().filter(F.size("items") >= 2)


@job
def stream_sales_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain units and revenue per product group over seven-day windows that slide by one day.

    Each batch is pre-aggregated by article and day before the catalogue join, then by product group and day before it
    is exploded into windows.
    """
    table = UpsertTable(
        spark,
        f"{output_dir}/sales_windows",
        SALES_WINDOWS_SCHEMA,
        ["window_start", "product_group"],
    )
    product_groups = read_article_labels(
        spark, input_dir, "product_group_name", "product_group"
    )

    def sum_sales(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("units").alias("units"), sum_or_zero("revenue").alias("revenue")
        )

    def upsert_sales_windows(batch: DataFrame, version: int) -> None:
        daily_sales = sum_sales(
            with_label(sum_sales(batch, "t_dat_date", "article_id"), product_groups),
            "t_dat_date",
            "product_group",
        )
        window_starts = F.array(
            *(F.date_sub("t_dat_date", offset) for offset in range(WINDOW_DAYS))
        )
        batch_totals = materialize(
            sum_sales(
                daily_sales.withColumn("window_start", F.explode(window_starts)),
                *table.keys,
            )
        )
        existing_totals = table.read(
            before=version, only=batch_totals.select(*table.keys)
        )
        table.upsert(
            sum_sales(batch_totals.union(existing_totals), *table.keys), version
        )

    sales = filter_valid_dates(
        read_stream(spark, input_dir, "fashion_transactions", pace)
    )
    unit_sales = sales.select(
        "t_dat_date",
        "article_id",
        F.lit(1).alias("units"),
        F.col("price").alias("revenue"),
    )
    run_batches(unit_sales, upsert_sales_windows, "sales_windows", output_dir, pace)
    return table.read()


@job
def stream_customer_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's first and last purchase date, purchase day count, units and spend for segmentation.

    The state store holds one row per customer. Its largest field is the set of purchase dates, which grows by at most
    one entry per calendar day.
    """
    totals = (
        filter_valid_dates(read_stream(spark, input_dir, "fashion_transactions", pace))
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.min("t_dat_date").alias("first_date"),
            F.max("t_dat_date").alias("last_date"),
            F.size(F.collect_set("t_dat_date")).cast("bigint").alias("n_days"),
            F.count("*").alias("units"),
            sum_or_zero("price").alias("spend"),
        )
    )
    table = UpsertTable(
        spark, f"{output_dir}/customer_totals", totals.schema, ["customer_id"]
    )
    run_batches(totals, table.upsert, "customer_totals", output_dir, pace)
    return table.read()
