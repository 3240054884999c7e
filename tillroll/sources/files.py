"""Read and write directory trees as DataFrames with one row per file.

Listing, reading and writing run on the executors. Unlike Spark's built-in file sources, this includes empty files
and names that start with ``_`` or ``.``, and the file index does not have to fit on a single machine.
"""

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tillroll.sources import storage
from tillroll.workspace import (
    materialize,
    set_default_arrow_batch_size,
    rereadable,
    repartition_by_keys,
)

Batches = Iterator[pa.RecordBatch]

ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, n_bytes bigint, modified_at timestamp_ntz"
)
BYTES_PER_TASK = 128 * 1024 * 1024
FILES_PER_TASK = 5000
# Approximate size of each batch of file contents that a task emits.
BYTES_PER_BATCH = 2 * 1024 * 1024


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, rest = uri.split(":", 1)
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` recursively and materialize the result.

    Returns ``root``, the relative ``file_path``, ``n_bytes`` and ``modified_at`` (UTC). Listing is distributed across
    the executors from the first level that has multiple subdirectories.
    """
    uri = storage.to_absolute_uri(spark, storage.require_path(spark, root))
    top_level_df = _expand_folders(
        storage.create_small_df(spark, [("", True)], ENTRY_SCHEMA), uri, descend=False
    )
    entries_df = _expand_folders(
        top_level_df.repartition(spark.sparkContext.defaultParallelism),
        uri,
        descend=True,
    )
    return materialize(entries_df.where("NOT is_folder").drop("is_folder")).withColumn(
        "root", F.lit(uri)
    )


def find_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Return the ``list_files`` row for each ``file_path`` that exists, without listing any directory."""
    spark = paths_df.sparkSession
    uri = storage.to_absolute_uri(spark, root)
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def stat_files(batches: Batches) -> Batches:
        filesystem, root_dir = _resolve_filesystem(uri)
        for batch in batches:
            entries = filesystem.get_file_info(
                [_safe_join(root_dir, path) for path in batch["file_path"].to_pylist()]
            )
            yield from _iter_entry_batches(
                [entry for entry in entries if entry.is_file], root_dir, schema
            )

    lookup_df = repartition_by_keys(paths_df.select("file_path"), "file_path")
    return materialize(
        lookup_df.mapInArrow(stat_files, ENTRY_SCHEMA).drop("is_folder")
    ).withColumn("root", F.lit(uri))


def _expand_folders(entries_df: DataFrame, root_uri: str, descend: bool) -> DataFrame:
    """Replace directory rows with their contents: fully if ``descend``, otherwise only until the tree branches."""

    def expand_partition(batches: Batches) -> Batches:
        filesystem, root = _resolve_filesystem(root_uri)
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder)
            paths = batch["file_path"].filter(is_folder).to_pylist()
            pending_dirs = [
                fs.FileInfo(posixpath.join(root, path), fs.FileType.Directory)
                for path in paths
            ]
            while pending_dirs and (descend or len(pending_dirs) == 1):
                children = filesystem.get_file_info(
                    fs.FileSelector(pending_dirs.pop().path)
                )
                pending_dirs += [
                    entry for entry in children if entry.type == fs.FileType.Directory
                ]
                yield from _iter_entry_batches(
                    [entry for entry in children if entry.is_file], root, batch.schema
                )
            yield from _iter_entry_batches(pending_dirs, root, batch.schema)

    return entries_df.mapInArrow(expand_partition, ENTRY_SCHEMA)


def _iter_entry_batches(
    entries: list[fs.FileInfo], root: str, schema: pa.Schema
) -> Batches:
    for start in range(0, len(entries), FILES_PER_TASK):
        rows = [
            (
                entry.path[len(root) :].lstrip("/"),
                not entry.is_file,
                entry.size,
                entry.mtime,
            )
            for entry in entries[start : start + FILES_PER_TASK]
        ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def with_content(files_df: DataFrame) -> DataFrame:
    """Add each file's bytes as a ``content`` column to ``list_files`` rows, unless the column already exists.

    Rows are repartitioned based on file count and total size before reading, so only metadata is shuffled.
    A null path yields null content.
    """
    set_default_arrow_batch_size(files_df.sparkSession)
    if "content" in files_df.columns:
        return files_df
    files_df = rereadable(files_df)
    n_files, n_bytes = files_df.agg(F.count("*"), F.sum("n_bytes")).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, n_files // FILES_PER_TASK, (n_bytes or 0) // BYTES_PER_TASK
    )
    schema = StructType(
        [*files_df.schema.toNullable(), StructField("content", BinaryType())]
    )
    return files_df.repartition(n_partitions).mapInArrow(_read_files, schema)


def _read_files(batches: Batches) -> Batches:
    for batch in batches:
        resolved_roots = {
            root: _resolve_filesystem(root)
            for root in batch["root"].drop_null().unique().to_pylist()
        }
        sizes = batch["n_bytes"].fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // BYTES_PER_BATCH
        for chunk in map(
            batch.slice,
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:],
        ):
            files = zip(chunk["root"].to_pylist(), chunk["file_path"].to_pylist())
            contents = [
                path and _read_file(*resolved_roots[root], path) for root, path in files
            ]
            yield chunk.append_column("content", pa.array(contents, pa.binary()))


def _read_file(filesystem: fs.FileSystem, root_dir: str, path: str) -> bytes:
    with filesystem.open_input_file(posixpath.join(root_dir, path)) as stream:
        return stream.read()


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each row's ``content`` to its ``file_path`` under ``root``, and return the number of files.

    Each file is staged and moved into place once complete, so a lost executor or aborted job leaves no partial output.
    """
    spark = files_df.sparkSession
    set_default_arrow_batch_size(spark)
    uri = storage.to_absolute_uri(spark, root)
    staging_suffix = f".unfinished-{uuid.uuid4().hex}"

    def write_partition(batches: Batches) -> Batches:
        filesystem, root_dir = _resolve_filesystem(uri)
        staging_path = f"{root_dir}{staging_suffix}/{uuid.uuid4().hex}"
        for batch in batches:
            targets = [
                _safe_join(root_dir, path) for path in batch["file_path"].to_pylist()
            ]
            for parent in {posixpath.dirname(target) for target in targets}:
                filesystem.create_dir(parent)
            for target, content in zip(targets, batch["content"]):
                with filesystem.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(staging_path, target)
            yield pa.record_batch({"n_files": pa.array([batch.num_rows], pa.int64())})

    hadoop_filesystem, hadoop_path = storage.resolve_hadoop_path(spark, root)
    hadoop_filesystem.mkdirs(hadoop_path)
    hadoop_filesystem.mkdirs(hadoop_path.suffix(staging_suffix))
    try:
        counts_df = files_df.select("file_path", "content").mapInArrow(
            write_partition, "n_files bigint"
        )
        return counts_df.agg(F.sum("n_files")).first()[0] or 0
    finally:
        hadoop_filesystem.delete(hadoop_path.suffix(staging_suffix), True)


def _safe_join(root_dir: str, path: str) -> str:
    """Join ``path`` to ``root_dir``. Paths come from input data, so reject path traversal outside ``root_dir``."""
    target = posixpath.normpath(posixpath.join(root_dir, path))
    if not target.startswith(f"{root_dir}/"):
        raise ValueError(f"File path {path!r} leads out of {root_dir}")
    return target
