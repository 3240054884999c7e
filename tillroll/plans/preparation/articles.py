"""Build the fashion article dimension table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import empty_to_null, null_to_unknown, zero_pad_id
from tillroll.plans.preparation.transactions import read_sold_articles
from tillroll.registry import job
from tillroll.sources.storage import write_parquet
from tillroll.sources.tables import read_table

ARTICLES_TABLE = "articles_processed"
TEXT_COLUMNS = (
    "prod_name",
    "product_type_name",
    "product_group_name",
    "colour_group_name",
    "detail_desc",
)


@job
def prepare_articles(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write sold articles with IDs zero-padded to match photo filenames and missing text replaced by ``Unknown``.

    ``output_dir`` must contain the sold-article list from ``prepare_transactions``. Duplicate catalogue rows are kept.
    """
    sold_articles = read_sold_articles(spark, output_dir)
    articles = read_table(spark, input_dir, "fashion_articles").select(
        zero_pad_id("article_id").alias("article_id"),
        *(
            null_to_unknown(empty_to_null(col_name)).alias(col_name)
            for col_name in TEXT_COLUMNS
        ),
    )
    return write_parquet(
        articles.join(sold_articles, "article_id", "left_semi"),
        f"{output_dir}/{ARTICLES_TABLE}",
    )
