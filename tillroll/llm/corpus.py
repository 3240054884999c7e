"""Read corpus tables and materialize derived DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.expressions import null_to_empty
from tillroll.sources.tables import find_table
from tillroll.workspace import materialize, repartition_across_cores

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, partitioned across the available cores even if it is a single small file."""
    return repartition_across_cores(
        spark.read.parquet(find_table(spark, input_dir, name, ".parquet"))
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and then delete its shuffle files, which can be as large as the corpus."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
