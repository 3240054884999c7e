"""Helpers for reading source tables as streams and running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.sources.csv import DIALECT
from tillroll.sources.schemas import FILE_TABLES, TABLES
from tillroll.sources.storage import qualify_path
from tillroll.sources.tables import Inputs, find_table
from tillroll.workspace import scratch_scope

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, Spark ignores files whose timestamp is more than a week older than that of the latest file.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per table in a micro-batch, and the trigger interval, such as ``1 minute``.

    If ``every`` is unset, the job processes all available files and then returns.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, input_dir: str, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    Reads from ``<name>.parquet``, falling back to ``<name>.csv``, which must have exactly the declared columns. Photos
    can also be read as binary files from the ``article_images`` directory tree.
    """
    table_path = find_table(
        spark, input_dir, name, ".parquet", "" if name in FILE_TABLES else ".csv"
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    if table_path.endswith(".parquet"):
        return reader.schema(TABLES[name]).parquet(table_path)
    if name not in FILE_TABLES:
        options = DIALECT | Inputs.of(input_dir).csv_options(name)
        return reader.options(**options).csv(
            table_path, TABLES[name], enforceSchema=False
        )

    files = reader.load(
        table_path, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, table_path)) + 2))
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
    )
    return files.select(relative_path, modified_at, "content").toDF(*TABLES[name].names)


def run_queries(
    writers: dict[str, DataStreamWriter], output_dir: str, trigger_config: TriggerConfig
) -> None:
    """Run named queries concurrently with the given trigger. If one fails, stop them all and raise its error."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{output_dir}/checkpoints/{name}"
                )
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    name: str,
    output_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    run_queries(
        {
            name: stream.writeStream.outputMode("update").foreachBatch(
                process_with_cleanup
            )
        },
        output_dir,
        trigger_config,
    )
