"""Incremental loading of late-arriving transactions.

The table is partitioned by month and load id. Each load writes its valid and quarantined rows first, then commits by
appending its source files to the manifest. After an interrupted load, the next run reuses the load id and overwrites
the uncommitted output. A delivered file must therefore stay in place until its load is committed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.ordering import dedupe_by_key
from tillroll.plans.deliveries.records import (
    read_delivered_files,
    parse_text_records,
    cast_fields,
)
from tillroll.plans.fashion import clean_columns
from tillroll.registry import job
from tillroll.sources import storage
from tillroll.sources.schemas import (
    CLEAN_TRANSACTIONS_SCHEMA,
    INT,
    STRING,
    TABLES,
    columns,
)
from tillroll.sources.tables import read_table
from tillroll.sources.versioned import AppendTable
from tillroll.workspace import materialize, resolve_output_folder, run_concurrently

RAW_TRANSACTIONS = TABLES["fashion_transactions"]
MONTHLY_SCHEMA = StructType(
    [*CLEAN_TRANSACTIONS_SCHEMA, *columns(month=DateType(), load=INT)]
)
INITIAL_LOAD_ID = 0


@job
def load_late_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered transaction files into the monthly table exactly once, and return monthly row counts and revenue.

    A new table is seeded from ``fashion_transactions``. Files are deduplicated by content hash, so a file redelivered
    under another name is skipped. Records without exactly four fields are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    manifest = _get_loaded_files_table(spark, folder)
    if manifest.next_version() == INITIAL_LOAD_ID:
        _write_monthly_partitions(
            read_table(spark, input_dir, "fashion_transactions"),
            folder,
            INITIAL_LOAD_ID,
        )
        manifest.append(
            storage.create_empty_df(spark, manifest.schema), INITIAL_LOAD_ID
        )
    add_transaction_files(
        read_delivered_files(spark, input_dir, "transactions"), folder
    )

    is_late = F.col("load") > INITIAL_LOAD_ID
    return (
        read_monthly_transactions(spark, folder)
        .groupBy("month")
        .agg(
            F.count_if(~is_late).alias("n_before"),
            F.count_if(is_late).alias("n_added"),
            sum_or_zero("price").alias("revenue"),
        )
    )


def add_transaction_files(files: DataFrame, output_dir: str) -> None:
    """Load the ``files`` with a new content hash, writing only to affected months and leaving existing files intact."""
    spark = files.sparkSession
    manifest = _get_loaded_files_table(spark, output_dir)
    unprocessed_files = files.withColumn("digest", F.sha2("content", 256)).join(
        manifest.read(), "digest", "left_anti"
    )
    new_files = materialize(
        dedupe_by_key(unprocessed_files, ["digest"], ["delivered_at", "file_path"])
    )
    if new_files.isEmpty():
        return

    load_id = manifest.next_version()
    records = materialize(
        parse_text_records(new_files.select("file_path", "content"), RAW_TRANSACTIONS)
    )
    is_well_formed = F.col("n_fields") == len(RAW_TRANSACTIONS)
    rejected = records.filter(~is_well_formed).select("file_path", "place", "record")
    run_concurrently(
        spark,
        lambda: _write_monthly_partitions(
            records.filter(is_well_formed).select(*cast_fields(RAW_TRANSACTIONS)),
            output_dir,
            load_id,
        ),
        lambda: storage.write_parquet(
            rejected, f"{output_dir}/rejected_transactions/load={load_id}"
        ),
    )
    manifest.append(new_files, load_id)


def read_monthly_transactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cleaned transactions from all committed loads, including the ``month`` and ``load`` columns."""
    transactions = storage.read_parquet(
        spark,
        storage.require_path(spark, f"{output_dir}/monthly_transactions"),
        MONTHLY_SCHEMA,
    )
    return transactions.filter(
        F.col("load") < _get_loaded_files_table(spark, output_dir).next_version()
    )


def _get_loaded_files_table(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(
        spark, f"{output_dir}/loaded_files", columns(digest=STRING, file_path=STRING)
    )


def _write_monthly_partitions(
    raw_transactions: DataFrame, output_dir: str, load_id: int
) -> None:
    cleaned = raw_transactions.select(*clean_columns()).withColumns(
        {"month": F.trunc("t_dat_date", "month"), "load": F.lit(load_id)}
    )
    # Rebalance so that small months are written as one file and large months are split across several.
    writer = cleaned.hint("rebalance", "month").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        f"{output_dir}/monthly_transactions",
        mode="overwrite",
        partitionBy=["month", "load"],
    )
