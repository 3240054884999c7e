"""Scans of delivered CSV folders, using either a declared schema or schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, parse_date
from tillroll.plans.deliveries.records import (
    has_invalid_field,
    read_delivered_files,
    split_into_records,
    parse_text_records,
    cast_fields,
)
from tillroll.registry import job
from tillroll.sources.schemas import TABLES
from tillroll.workspace import materialize

LEADING_ZERO_PATTERN = r"^0\d+\z"


@job
def csv_scan_typed(
    spark: SparkSession,
    input_dir: str,
    folder: str = "orders",
    layout: str = "grocery_orders",
) -> DataFrame:
    """Read a folder of delivered files with a table's schema, keeping all records and flagging malformed ones.

    ``layout`` names the table whose schema is used. A field that fails to parse becomes null without affecting the
    other fields. A record is malformed if it has such a field or the wrong number of fields.
    """
    schema = TABLES[layout]
    is_malformed = (F.col("n_fields") != len(schema)) | has_invalid_field(schema)
    records = parse_text_records(read_delivered_files(spark, input_dir, folder), schema)
    return records.select(
        "file_path", *cast_fields(schema), is_malformed.alias("malformed")
    )


@job
def csv_scan_inferred(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer column names and types for each delivery folder from a full scan of its values.

    ``n_leading_zero`` counts values, such as ids, that would lose leading zeros in a numeric cast. Column names come
    from the header of the folder's first file.
    """
    records = split_into_records(read_delivered_files(spark, input_dir))
    folder = F.substring_index("file_path", "/", 1)
    fields = records.select(
        "file_path", "place", F.posexplode("fields").alias("position", "field")
    )
    is_header = F.col("place") == 0
    value = F.when(~is_header, F.col("field"))
    type_checks = {
        "integer": value.rlike(INTEGER_PATTERN),
        "double": value.rlike(DECIMAL_PATTERN),
        "date": F.when(value.isNotNull(), parse_date(value).isNotNull()),
    }
    profiles = fields.groupBy(folder.alias("folder"), "position").agg(
        F.min(F.when(is_header, F.struct("file_path", "field"))).alias("header"),
        F.coalesce(
            *(
                F.when(F.every(check), type_name)
                for type_name, check in type_checks.items()
            )
        ).alias("fitting_type"),
        F.count(value).alias("n_values"),
        F.count_if(~is_header).alias("n_fields"),
        F.count_if(value.rlike(LEADING_ZERO_PATTERN)).alias("n_leading_zero"),
    )
    profiles = materialize(profiles)
    # Every header and record has a field at position 0, so its profile gives the folder's first file and record count.
    folder_stats = profiles.filter("position = 0").select(
        "folder", "header.file_path", "n_fields"
    )
    return (
        profiles.join(folder_stats.toDF("folder", "first_file", "n_records"), "folder")
        .filter("header.file_path = first_file")
        .selectExpr(
            "folder",
            "position + 1 AS position",
            "header.field AS column_name",
            "coalesce(fitting_type, 'string') AS inferred_type",
            "n_values",
            "n_records - n_values AS n_missing",
            "n_leading_zero",
        )
    )
