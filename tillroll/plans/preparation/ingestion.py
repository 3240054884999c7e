"""Ingest raw CSV exports from any location into the tables that downstream jobs read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.functions.text import empty_to_null
from tillroll.registry import job
from tillroll.sources.schemas import FASHION_TABLES, STRING
from tillroll.sources.storage import create_small_df, write_parquet
from tillroll.sources.tables import read_table
from tillroll.workspace import map_concurrently, resolve_output_folder

SOURCE_TABLES = (
    "grocery_orders",
    "grocery_products",
    "order_products_prior",
    "order_products_train",
    *FASHION_TABLES,
)
COLUMN_PROFILE_SCHEMA = "table_name string, column_name string, n_rows bigint, n_null bigint, checksum bigint, total double"


@job
def ingest_raw_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven raw exports as Parquet tables and return a profile of every written column.

    Pass ``input_dir`` as ``Inputs``, or use ``--table`` and ``--escape``, to set each export's path and quote escape
    character. Nothing is written if any export is missing. Data is unchanged, except that empty strings become null.
    ``checksum`` sums the CRC-32 of a string column's values, and ``total`` sums a numeric column's finite values.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_dfs = dict(
        zip(
            SOURCE_TABLES,
            map_concurrently(
                spark, lambda name: read_table(spark, input_dir, name), SOURCE_TABLES
            ),
        )
    )

    def ingest_table(name: str) -> list[tuple]:
        string_columns = [
            field.name for field in raw_dfs[name].schema if field.dataType == STRING
        ]
        normalized_df = raw_dfs[name].withColumns(
            {column: empty_to_null(column) for column in string_columns}
        )
        written_df = write_parquet(normalized_df, f"{folder}/{name}.parquet")
        profiles = written_df.agg(*map(_profile_column, written_df.schema)).first()
        return [
            (name, column, *profile)
            for column, profile in zip(written_df.columns, profiles)
        ]

    return create_small_df(
        spark,
        [
            row
            for rows in map_concurrently(spark, ingest_table, SOURCE_TABLES)
            for row in rows
        ],
        COLUMN_PROFILE_SCHEMA,
    )


def _profile_column(field: StructField) -> Column:
    value = F.col(field.name)
    checksum = F.lit(None)
    total = F.lit(None)
    if field.dataType == STRING:
        checksum = F.zeroifnull(
            F.sum(F.crc32(value).cast("decimal(20, 0)")) % 2**32
        ).cast("bigint")
    else:
        numeric_value = value.cast("double")
        total = F.zeroifnull(
            F.sum(F.when(F.abs(numeric_value) < float("inf"), numeric_value))
        )
    return F.struct(F.count("*"), F.count_if(value.isNull()), checksum, total)
