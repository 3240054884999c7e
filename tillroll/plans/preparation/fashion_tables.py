"""Resumable pipeline that runs all fashion preparation jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.preparation import transactions
from tillroll.plans.preparation.articles import ARTICLES_TABLE, prepare_articles
from tillroll.plans.preparation.customers import CUSTOMERS, prepare_customers
from tillroll.plans.preparation.transactions import (
    BASKETS,
    CLEAN_TRANSACTIONS,
    SOLD_ARTICLES,
)
from tillroll.registry import job
from tillroll.sources import storage
from tillroll.workspace import map_concurrently, resolve_output_folder

log = logging.getLogger(__name__)

# Tables built after the clean transactions. Each depends on the previous table in its chain; chains run concurrently.
TABLE_DEPENDENCY_CHAINS = ([BASKETS], [SOLD_ARTICLES, ARTICLES_TABLE], [CUSTOMERS])


@job
def prepare_fashion_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the transaction, article and customer jobs, and return the row counts of their five output tables.

    Tables completed by an earlier run are skipped, and missing or partially written tables are rebuilt. Rerun the job
    to resume after an interruption. New input requires a new ``output_dir``.
    """
    folder = resolve_output_folder(spark, output_dir)

    def read_transactions() -> DataFrame:
        return transactions.read_clean_transactions(spark, folder)

    writers = {
        CLEAN_TRANSACTIONS: lambda: transactions.write_clean_transactions(
            spark, input_dir, folder
        ),
        BASKETS: lambda: transactions.write_baskets(read_transactions(), folder),
        SOLD_ARTICLES: lambda: transactions.write_sold_articles(
            read_transactions(), folder
        ),
        ARTICLES_TABLE: lambda: prepare_articles(spark, input_dir, folder),
        CUSTOMERS: lambda: prepare_customers(spark, input_dir, folder),
    }

    def write_pending_tables(table_names: list[str]) -> None:
        for table_name in table_names:
            if storage.is_write_complete(spark, f"{folder}/{table_name}"):
                log.info("Keeping the finished output %s", table_name)
            else:
                writers[table_name]()

    def count_rows(table_name: str) -> tuple[str, int]:
        if table_name == SOLD_ARTICLES:
            return table_name, transactions.read_sold_articles(spark, folder).count()
        return table_name, spark.read.parquet(f"{folder}/{table_name}").count()

    write_pending_tables([CLEAN_TRANSACTIONS])
    map_concurrently(spark, write_pending_tables, TABLE_DEPENDENCY_CHAINS)
    return storage.create_small_df(
        spark,
        map_concurrently(spark, count_rows, writers),
        "output string, n_rows bigint",
    )
