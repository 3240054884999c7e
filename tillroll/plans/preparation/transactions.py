"""Clean fashion transactions and derive baskets and the list of sold articles from them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import empty_to_null
from tillroll.operators.baskets import collect_bags
from tillroll.plans.fashion import CUSTOMER_DAY_KEYS, clean_columns
from tillroll.registry import job
from tillroll.sources import schemas, storage
from tillroll.sources.csv import read_csv, write_csv
from tillroll.sources.tables import read_table
from tillroll.workspace import resolve_output_folder, run_concurrently

log = logging.getLogger(__name__)

CLEAN_TRANSACTIONS = "cleaned_transactions"
BASKETS = "market_baskets"
SOLD_ARTICLES = "valid_articles"


@job
def prepare_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned transactions, baskets and sold articles, and return the cleaned transactions.

    The raw file is parsed once; the other two outputs read only the columns they need from the written table.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    clean_df = write_clean_transactions(spark, input_dir, output_dir)
    run_concurrently(
        spark,
        lambda: write_baskets(clean_df, output_dir),
        lambda: write_sold_articles(clean_df, output_dir),
    )
    return clean_df


@job
def build_baskets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write baskets of purchases grouped by customer and day, directly from the raw transactions."""
    return write_baskets(
        _read_and_clean_transactions(spark, input_dir),
        resolve_output_folder(spark, output_dir),
    )


@job
def list_sold_articles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the zero-padded IDs of all sold articles as CSV, directly from the raw transactions."""
    return write_sold_articles(
        _read_and_clean_transactions(spark, input_dir),
        resolve_output_folder(spark, output_dir),
    )


def _read_and_clean_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    raw_df = read_table(spark, input_dir, "fashion_transactions")
    return raw_df.withColumn("customer_id", empty_to_null("customer_id")).select(
        *clean_columns()
    )


def write_clean_transactions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Clean and write every raw row. Duplicates are kept because each row represents one unit sold."""
    clean_df = storage.write_parquet(
        _read_and_clean_transactions(spark, input_dir),
        f"{output_dir}/{CLEAN_TRANSACTIONS}",
    )
    log.info("Read %d transactions", clean_df.count())
    return clean_df


def write_baskets(clean_df: DataFrame, output_dir: str) -> DataFrame:
    """Write customer-day baskets with at least two units. Null customers and dates are grouped like any other key."""
    baskets = collect_bags(clean_df, CUSTOMER_DAY_KEYS, "article_id").filter(
        "size(items) >= 2"
    )
    return storage.write_parquet(baskets, f"{output_dir}/{BASKETS}")


def write_sold_articles(clean_df: DataFrame, output_dir: str) -> DataFrame:
    """Export the distinct article IDs and read them back as strings to preserve leading zeros."""
    return write_csv(
        clean_df.select("article_id").dropna().distinct(),
        f"{output_dir}/{SOLD_ARTICLES}",
    )


def read_clean_transactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cleaned transactions table."""
    path = storage.require_complete_write(
        spark, f"{output_dir}/{CLEAN_TRANSACTIONS}", "prepare_transactions"
    )
    return storage.read_parquet(spark, path, schemas.CLEAN_TRANSACTIONS_SCHEMA)


def read_sold_articles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported IDs of sold articles as strings."""
    path = storage.require_complete_write(
        spark, f"{output_dir}/{SOLD_ARTICLES}", "prepare_transactions"
    )
    return read_csv(
        spark, path, schemas.columns(article_id=schemas.STRING), multiline=False
    )
