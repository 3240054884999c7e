"""Path and Parquet utilities for any filesystem that Spark supports."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import count

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing or the upstream job that writes it did not finish."""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's file sources report it."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, percent-encoded URI that resolves the same way on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the direct children of ``directory``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def require_complete_write(spark: SparkSession, path: str, upstream_job: str) -> str:
    """Return ``path`` if its write completed; otherwise raise ``MissingInputError`` naming the upstream job."""
    if not is_write_complete(spark, path):
        raise MissingInputError(
            f"{path} is missing or unfinished; run {upstream_job} first."
        )
    return path


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows that Spark can use without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_json(spark: SparkSession, document: dict, path: str) -> None:
    """Write a small JSON file to ``path``, overwriting any existing file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document, indent=2).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, require_path(spark, path))
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


@contextmanager
def written_together(
    spark: SparkSession, manifest: str, **details: object
) -> Iterator[None]:
    """Mark the manifest unfinished while related tables are overwritten, so readers do not mix old and new versions."""
    write_json(spark, {"finished": False}, manifest)
    yield
    write_json(spark, {"finished": True, **details}, manifest)


def read_manifest(spark: SparkSession, manifest: str, upstream_job: str) -> dict:
    """Read a ``written_together`` manifest. Raise an error naming the upstream job if it is missing or unfinished."""
    details = read_json(spark, manifest) if exists(spark, manifest) else {}
    if not details.get("finished"):
        raise MissingInputError(
            f"{manifest} is missing or unfinished; run {upstream_job} first."
        )
    return details


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema to skip schema inference."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the data read back from it."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    written_df = read_parquet(df.sparkSession, path, df.schema)
    return written_df.select(*df.columns) if partition_by else written_df


def swap_in_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace a table that may have concurrent readers by staging it at ``<path>.next`` and renaming once complete."""
    write_parquet(df, f"{path}.next")
    finish_swap(df.sparkSession, path)
    return read_parquet(df.sparkSession, path, df.schema)


def finish_swap(spark: SparkSession, path: str) -> None:
    """Promote a fully written staged table, if any. The previous table is backed up as ``<path>.old-<version>``."""
    if not is_write_complete(spark, f"{path}.next"):
        return
    backup_path = next(
        candidate
        for version in count()
        if not exists(spark, candidate := f"{path}.old-{version}")
    )
    for source, target in [(path, backup_path), (f"{path}.next", path)]:
        filesystem, hadoop_path = resolve_hadoop_path(spark, source)
        if filesystem.exists(hadoop_path) and not filesystem.rename(
            hadoop_path, resolve_hadoop_path(spark, target)[1]
        ):
            raise OSError(f"Could not move {source} to {target}")
