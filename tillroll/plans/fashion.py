"""Fashion table readers and transformations shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.demographics import age_cohort, plausible_age
from tillroll.functions.parsing import parse_date
from tillroll.functions.text import null_to_unknown, zero_pad_id
from tillroll.operators.baskets import Baskets, collect_baskets
from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import read_table

CUSTOMER_DAY_KEYS = ["customer_id", "t_dat_date"]
CUSTOMER_ARTICLE_KEYS = ["customer_id", "article_id"]
HOLDOUT_DAYS = 28


def clean_columns() -> list[Column]:
    """Return the transaction columns with the date parsed and the article ID zero-padded to match image filenames."""
    return [
        parse_date("t_dat").alias("t_dat_date"),
        F.col("customer_id"),
        zero_pad_id("article_id").alias("article_id"),
        F.col("price"),
    ]


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Replace ``t_dat`` with the parsed ``t_dat_date`` and drop rows without a valid date."""
    return (
        raw_df.withColumn("t_dat_date", parse_date("t_dat"))
        .drop("t_dat")
        .filter("t_dat_date IS NOT NULL")
    )


def read_dated_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all transactions with a valid date."""
    return filter_valid_dates(read_table(spark, input_dir, "fashion_transactions"))


def read_customer_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read transactions with a valid date and a non-null ``customer_id``."""
    return read_dated_transactions(spark, input_dir).filter("customer_id IS NOT NULL")


def read_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``customer_id``, ``article_id`` and ``t_dat_date`` where all are non-null, one row per unit sold."""
    valid_df = read_customer_transactions(spark, input_dir).filter(
        "article_id IS NOT NULL"
    )
    return valid_df.select("customer_id", "article_id", "t_dat_date")


def build_daily_baskets(purchases: DataFrame) -> Baskets:
    """Build a basket of distinct articles per customer and day, keeping baskets with at least two articles."""
    return collect_baskets(purchases, CUSTOMER_DAY_KEYS, "article_id")


def is_recent(df: DataFrame, days: int = HOLDOUT_DAYS) -> Column:
    """Return whether ``t_dat_date`` falls in the window of ``days`` days ending on the latest date in ``df``."""
    max_date = df.agg(F.max("t_dat_date")).first()[0]
    return F.col("t_dat_date") > F.date_sub(F.lit(max_date), days)


def split_by_date(
    df: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and validation sets, holding out the last ``holdout_days`` days."""
    is_holdout = is_recent(df, holdout_days)
    return df.filter(~is_holdout), df.filter(is_holdout)


def week_start() -> Column:
    """Truncate ``t_dat_date`` to the Monday of its week."""
    return F.trunc("t_dat_date", "week").alias("week_start")


def read_article_labels(
    spark: SparkSession, input_dir: str, source_col: str, label_col: str
) -> DataFrame:
    """Read distinct ``article_id`` and ``source_col`` (as ``label_col``) pairs. Null labels become ``Unknown``."""
    articles = read_table(spark, input_dir, "fashion_articles")
    return articles.select(
        "article_id", null_to_unknown(source_col).alias(label_col)
    ).distinct()


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join ``df`` to labels from ``read_article_labels``. Null or unmatched article IDs get ``Unknown``."""
    label_col = labels.columns[1]
    return lookup_join(df, labels, "article_id", "left").withColumn(
        label_col, null_to_unknown(label_col)
    )


def customer_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one age ``cohort`` per non-null ``customer_id``, based on the customer's minimum plausible age."""
    customers = read_table(spark, input_dir, "fashion_customers").filter(
        "customer_id IS NOT NULL"
    )
    return customers.groupBy("customer_id").agg(
        age_cohort(F.min(plausible_age("age"))).alias("cohort")
    )
