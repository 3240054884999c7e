"""Locate and read tables in an input directory by name, in any supported format."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import storage
from tillroll.sources.csv import (
    QUOTE_ESCAPE_CHAR,
    KEEP_EMPTY_STRING_OPTIONS,
    read_csv,
    read_csv_by_name,
)
from tillroll.sources.files import list_files
from tillroll.sources.schemas import FREE_TEXT_TABLES, GROCERY_TABLES, TABLES


class Inputs(str):
    """An input directory with per-table overrides. Every job accepts one as its ``input_dir``.

    ``paths`` overrides a table's location: Parquet if the path ends in ``.parquet``, otherwise CSV or a directory
    tree. ``escapes`` sets the escape character for CSV tables that do not double their embedded quotes. ``multiline``
    lists the CSV tables, in addition to the catalogue tables, whose fields may contain line breaks.
    """

    def __new__(
        cls,
        input_dir: str,
        paths: Mapping[str, str] | None = None,
        escapes: Mapping[str, str] | None = None,
        multiline: Iterable[str] = (),
    ) -> "Inputs":
        inputs = super().__new__(cls, input_dir)
        inputs.paths, inputs.escapes, inputs.multiline = (
            paths or {},
            escapes or {},
            FREE_TEXT_TABLES.union(multiline),
        )
        if unknown_tables := sorted(
            {*inputs.paths, *inputs.escapes, *inputs.multiline} - set(TABLES)
        ):
            raise ValueError(f"There is no table named {', '.join(unknown_tables)}")
        return inputs

    @classmethod
    def of(cls, input_dir: str) -> "Inputs":
        """Return ``input_dir`` if it is already an ``Inputs``; otherwise wrap it with no overrides."""
        return input_dir if isinstance(input_dir, cls) else cls(input_dir)

    def csv_options(self, name: str) -> dict[str, str | bool]:
        """Return the CSV reader options for a table."""
        return {
            "escape": self.escapes.get(name, QUOTE_ESCAPE_CHAR),
            "multiline": name in self.multiline,
            **KEEP_EMPTY_STRING_OPTIONS,
        }


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or a directory.

    Grocery CSVs have a fixed layout and are mapped by position; fashion exports vary and are mapped by header name.
    """
    path = find_table(spark, input_dir, name, ".parquet", ".csv")
    schema = TABLES[name]
    if path.endswith(".parquet"):
        return storage.read_parquet(spark, path, schema)
    csv_reader = read_csv if name in GROCERY_TABLES else read_csv_by_name
    return csv_reader(spark, path, schema, **Inputs.of(input_dir).csv_options(name))


def read_file_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` or the directory tree ``<name>`` as one row per file.

    Rows include ``file_path``, a timestamp and ``n_bytes``. Filter them before calling ``files.with_content`` so that
    only the selected files in a directory tree are read.
    """
    path = find_table(spark, input_dir, name, ".parquet", "")
    schema = TABLES[name]
    if path.endswith(".parquet"):
        return storage.read_parquet(spark, path, schema).withColumn(
            "n_bytes", F.octet_length("content").cast("bigint")
        )
    _, timestamp_column, _ = schema.names
    return list_files(spark, path).withColumnRenamed("modified_at", timestamp_column)


def find_table(spark: SparkSession, input_dir: str, name: str, *suffixes: str) -> str:
    """Resolve a table's path: use its override if set, otherwise try each of ``suffixes`` in ``input_dir`` in order."""
    override_path = Inputs.of(input_dir).paths.get(name)
    paths = (
        [override_path.rstrip("/")]
        if override_path
        else [f"{input_dir}/{name}{suffix}" for suffix in suffixes]
    )
    for path in paths:
        if storage.exists(spark, path):
            return path
    raise storage.MissingInputError(
        f"Input table {name} not found; looked for {' and '.join(paths)}"
    )
