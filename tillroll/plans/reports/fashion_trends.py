"""Fashion sales over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_finite, sum_or_zero
from tillroll.operators.ordering import top_k
from tillroll.plans.fashion import (
    read_article_labels,
    read_customer_transactions,
    read_dated_transactions,
    week_start,
    with_label,
)
from tillroll.registry import job

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


@job
def sales_trend(
    spark: SparkSession,
    input_dir: str,
    attribute: str = "colour_group_name",
    label: str = "colour",
) -> DataFrame:
    """Compute weekly units, revenue, unit share and week-over-week change by colour or another catalogue attribute.

    Sales are pre-aggregated by article and week to keep the catalogue join small and avoid skew from popular articles.
    """
    article_sales = (
        read_dated_transactions(spark, input_dir)
        .groupBy(week_start(), "article_id")
        .agg(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    weekly_sales = (
        with_label(
            article_sales, read_article_labels(spark, input_dir, attribute, label)
        )
        .groupBy("week_start", label)
        .agg(F.sum("units").alias("units"), sum_or_zero("revenue").alias("revenue"))
    )
    return weekly_sales.withColumns(
        {
            "unit_share": F.col("units")
            / F.sum("units").over(Window.partitionBy("week_start")),
            "units_change": F.col("units") - _sum_prior_units(label, weeks=1),
        }
    )


@job
def trending_articles(
    spark: SparkSession, input_dir: str, k: int = 10, baseline_weeks: int = 4
) -> DataFrame:
    """Return each week's top ``k`` articles by increase in units over their trailing average.

    Weeks without sales count as 0 in the average, so a new article's increase equals its units sold.
    """
    sales = read_dated_transactions(spark, input_dir).filter("article_id IS NOT NULL")
    weekly_sales = sales.groupBy(week_start(), "article_id").agg(
        F.count("*").alias("units")
    )
    sales_with_baseline = weekly_sales.withColumn(
        "baseline", _sum_prior_units("article_id", baseline_weeks) / baseline_weeks
    )
    rising_articles = sales_with_baseline.withColumn(
        "rise", F.col("units") - F.col("baseline")
    ).filter("rise > 0")
    ranked_articles = top_k(
        rising_articles, k, [F.desc("rise"), "article_id"], per=["week_start"]
    )
    return ranked_articles.select(
        "week_start", "rank", "article_id", "units", "baseline", "rise"
    )


@job
def approx_distinct_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each product group's distinct buyers per week and over a rolling four-week window.

    Customer IDs are aggregated map-side into HyperLogLog sketches, and the rolling estimate unions the weekly sketches.
    """
    product_groups = read_article_labels(
        spark, input_dir, "product_group_name", "product_group"
    )
    sales = (
        read_customer_transactions(spark, input_dir)
        .withColumn("customer_id", F.xxhash64("customer_id"))
        .drop("price")
    )
    weekly_sketches = (
        with_label(sales, product_groups)
        .groupBy(week_start(), "product_group")
        .agg(
            F.count("*").alias("units"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    four_week_sketch = F.hll_union_agg("buyers").over(_weeks("product_group", -3, 0))
    return weekly_sketches.select(
        "week_start",
        "product_group",
        "units",
        F.hll_sketch_estimate("buyers").alias("buyers_week"),
        F.hll_sketch_estimate(four_week_sketch).alias("buyers_4_weeks"),
    )


@job
def approx_price_quantiles(
    spark: SparkSession, input_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per product type and month to track markdowns."""
    valid_sales = (
        read_dated_transactions(spark, input_dir)
        .filter((F.col("price") > 0) & is_finite("price"))
        .drop("customer_id")
    )
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        with_label(
            valid_sales,
            read_article_labels(spark, input_dir, "product_type_name", "product_type"),
        )
        .groupBy(F.trunc("t_dat_date", "month").alias("month"), "product_type")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def _weeks(partition_key: str, start: int, end: int) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` weeks relative to the current row, counting weeks with no rows."""
    return (
        Window.partitionBy(partition_key)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(7 * start, 7 * end)
    )


def _sum_prior_units(partition_key: str, weeks: int) -> Column:
    return F.coalesce(F.sum("units").over(_weeks(partition_key, -weeks, -1)), F.lit(0))
