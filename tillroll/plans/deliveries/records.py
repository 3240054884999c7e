"""CSV parsing for delivered files. Fields are read as strings and then cast, so one bad field cannot mask another."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.parsing import parse_field, split_fields, split_records
from tillroll.sources.files import with_content
from tillroll.sources.tables import read_file_table

DELIVERIES_TABLE = "csv_deliveries"
BYTE_ORDER_MARK = "\ufeff"


def read_delivered_files(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Read ``file_path``, ``delivered_at`` and ``content`` for delivered files, optionally filtered to one folder."""
    files = read_file_table(spark, input_dir, DELIVERIES_TABLE)
    if folder:
        files = files.filter(F.col("file_path").startswith(f"{folder}/"))
    return with_content(files).select(
        "file_path", "delivered_at", F.col("content").cast("string")
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per ``record``, with its ``fields`` and index ``place`` (0 for the header)."""
    metadata_cols = [name for name in files.columns if name != "content"]
    records = split_records(F.regexp_replace("content", f"^{BYTE_ORDER_MARK}", ""))
    exploded = files.select(
        *metadata_cols, F.posexplode(records).alias("place", "record")
    )
    return exploded.withColumn("fields", split_fields("record"))


def parse_text_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per non-header record, with its file metadata, ``place``, raw ``record`` and ``n_fields``.

    Fields are appended as string columns, mapped to the names in ``schema`` by position.
    """
    fields = {name: F.get("fields", index) for index, name in enumerate(schema.names)}
    return (
        split_into_records(files)
        .filter("place > 0")
        .withColumns({"n_fields": F.size("fields"), **fields})
        .drop("fields")
    )


def cast_fields(schema: StructType) -> list[Column]:
    """Cast the string fields to the types in ``schema``. Values that fail to parse become null."""
    return [
        parse_field(field.name, field.dataType).alias(field.name) for field in schema
    ]


def has_invalid_field(schema: StructType) -> Column:
    """Return a condition that is true if any non-null field fails to parse as its type in ``schema``."""
    parse_failures = (
        F.isnotnull(field.name) & parse_field(field.name, field.dataType).isNull()
        for field in schema
    )
    return F.greatest(F.lit(False), *parse_failures)
