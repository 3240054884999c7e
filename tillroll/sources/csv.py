"""Read and write UTF-8 CSV with a header row, preserving whitespace.

By default, embedded quotes are escaped by doubling and backslashes are literal. LF and CRLF line endings may be
mixed within a file. Lines that are empty or contain only spaces are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.schemas import STRING, columns
from tillroll.sources.storage import require_path

QUOTE_ESCAPE_CHAR = '"'
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": QUOTE_ESCAPE_CHAR,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Reader options that treat only unquoted empty fields as null and preserve "" as an empty string.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file or directory. ``schema`` is applied by position; without one, all columns are strings.

    By default each line is one record, so files are splittable and an unbalanced quote corrupts only its own line.
    With ``multiline``, quoted fields may contain line breaks, but each file is parsed by a single task.
    ``options`` are passed to Spark's reader, for example ``inferSchema=True`` or a different ``escape``.
    """
    reader = spark.read.options(**{**DIALECT, "recursiveFileLookup": True, **options})
    if not multiline:
        return reader.csv(require_path(spark, path), schema)

    # Set lineSep explicitly; otherwise Spark assumes every line has the same line ending as the header.
    string_schema = schema and columns(**dict.fromkeys(schema.names, STRING))
    raw_df = reader.csv(
        require_path(spark, path), string_schema, multiLine=True, lineSep="\n"
    )
    names = [name.removesuffix("\r") for name in raw_df.columns]
    *other_fields, last_field = fields = [
        f"field_{index}" for index in range(len(names))
    ]
    is_blank = F.col(fields[0]).rlike(r"^ *\r?\z") & (
        F.size(F.array_compact(F.array(*fields))) == 1
    )
    stripped_last = F.when(
        F.col(last_field) != "\r", F.regexp_replace(last_field, r"\r\z", "")
    )
    clean_df = (
        raw_df.toDF(*fields)
        .filter(~is_blank.eqNullSafe(True))
        .select(*other_fields, stripped_last)
        .toDF(*names)
    )
    return _cast_to_schema(clean_df, schema) if schema else clean_df


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read the ``schema`` columns from CSV by header name, ignoring column order and header case.

    Extra columns are dropped, and values that cannot be cast become null.
    """
    raw_df = read_csv(spark, path, None, multiline, enforceSchema=False, **options)
    header = {name.lower(): name for name in raw_df.columns}
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(f"{path} has no column named {', '.join(missing_columns)}")
    return _cast_to_schema(
        raw_df.select(*(raw_df[header[name]].alias(name) for name in schema.names)),
        schema,
    )


def write_csv(df: DataFrame, path: str, multiline: bool = False) -> DataFrame:
    """Overwrite the CSV directory at ``path`` and return the data read back with ``read_csv``."""
    df.write.options(**DIALECT).csv(path, mode="overwrite")
    return read_csv(df.sparkSession, path, df.schema, multiline)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(F.col(field.name).try_cast(field.dataType) for field in schema))
