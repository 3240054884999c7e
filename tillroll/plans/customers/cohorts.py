"""Age cohorts and monthly retention for fashion customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_or_zero
from tillroll.plans.fashion import customer_cohorts, read_customer_transactions
from tillroll.registry import job
from tillroll.sources.storage import write_parquet
from tillroll.sources.tables import read_table
from tillroll.workspace import resolve_output_folder


@job
def age_cohorts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's age cohort, and return customers, buyers, units and revenue per cohort."""
    cohorts = write_parquet(
        customer_cohorts(spark, input_dir),
        f"{resolve_output_folder(spark, output_dir)}/customer_cohorts",
    )
    customer_totals = (
        read_table(spark, input_dir, "fashion_transactions")
        .groupBy("customer_id")
        .agg(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    return (
        cohorts.join(customer_totals, "customer_id", "left")
        .groupBy("cohort")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("units").alias("n_buyers"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


@job
def customer_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    monthly_spend = (
        read_customer_transactions(spark, input_dir)
        .groupBy("customer_id", F.trunc("t_dat_date", "month").alias("month"))
        .agg(F.sum("price").alias("spend"))
    )
    cohort_activity = (
        monthly_spend.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("n_active"), sum_or_zero("spend").alias("revenue"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("first_month"))
    return cohort_activity.select(
        "first_month",
        F.months_between("month", "first_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "n_active",
        (F.col("n_active") / cohort_size).alias("retention"),
        "revenue",
    )
