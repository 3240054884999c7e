"""Helpers to size, repartition and materialize intermediate results, using shared storage to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
# Spark automatically splits larger files across cores.
SMALL_BYTES_PER_CORE = 128 * 1024 * 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_run_folders: dict[tuple[str, str], str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this application's directory on shared storage. It is deleted when the application exits."""
    shared_dir = get_shared_folder(spark)
    app_id = spark.sparkContext.applicationId
    if (shared_dir, app_id) not in _run_folders:
        filesystem, hadoop_path = storage.resolve_hadoop_path(
            spark, f"{shared_dir}/tillroll-{uuid.uuid4().hex}"
        )
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        _run_folders[shared_dir, app_id] = filesystem.makeQualified(
            hadoop_path
        ).toString()
    return _run_folders[shared_dir, app_id]


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path on shared storage, deleted when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a new directory within the context, and delete that directory on exit."""
    path = new_scratch_path(spark, "scope")
    filesystem, hadoop_path = storage.resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a scratch directory for callers that only need the returned DataFrame."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(frame.sparkSession)
    table = storage.write_parquet(frame, path)
    _scratch_tables[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``, which must not be read again. Ignore other tables."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            filesystem, hadoop_path = storage.resolve_hadoop_path(
                table.sparkSession, path
            )
            filesystem.delete(hadoop_path, True)


def rereadable(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` if its plan contains a shuffle, so that it is cheap to read more than once."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return materialize(frame) if re.search(r"\bExchange\b", plan) else frame


def size_in_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``. For a stored table, this is the actual size of its files."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether ``frame`` is within the session's broadcast join threshold."""
    return (
        size_in_bytes(frame) <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_across_cores(table: DataFrame) -> DataFrame:
    """Repartition a small stored table across all cores to parallelize expensive per-row processing."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    is_small = (
        len(table.inputFiles()) < cores
        and size_in_bytes(table) < cores * SMALL_BYTES_PER_CORE
    )
    return table.repartition(cores) if is_small else table


def repartition_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step whose output is much larger than its input.

    The explicit partition count stops Spark from coalescing partitions based on the input size.
    """
    spark = frame.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return frame.repartition(num_partitions, *keys)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless a size is already configured, since they use off-heap memory."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
