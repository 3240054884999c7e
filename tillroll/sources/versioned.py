"""Versioned Parquet tables in which each version stores only the changed rows.

Each version is a directory that becomes visible only once its write completes, and rewriting a version overwrites it.
Readers therefore never see a partial update, and a single writer that replays its last version after a restart
applies it exactly once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources import storage
from tillroll.sources.schemas import BIGINT, columns
from tillroll.workspace import rereadable

VERSION = "version="
SNAPSHOT = "snapshot="
LAYOUT = "_layout.json"
# One or more DataFrames of distinct keys to filter by. A row must match all of them.
Keys = DataFrame | Sequence[DataFrame]


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: StructType

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        names = (
            name
            for name in storage.list_child_names(self.spark, self.path)
            if name.startswith(VERSION)
        )
        versions_desc = sorted(
            (int(name.removeprefix(VERSION)) for name in names), reverse=True
        )
        return next(
            (version + 1 for version in versions_desc if self._has(VERSION, version)), 0
        )

    def _folder(self, prefix: str, version: int) -> str:
        return f"{self.path}/{prefix}{version}"

    def _has(self, prefix: str, version: int) -> bool:
        return storage.is_write_complete(self.spark, self._folder(prefix, version))

    def _write(self, df: DataFrame, prefix: str, version: int) -> DataFrame:
        return storage.write_parquet(
            df.select(*self.schema.names), self._folder(prefix, version)
        )


@dataclass(frozen=True)
class AppendTable(_VersionedTable):
    """An append-only versioned table."""

    def read(self, before: int | None = None, only: Keys = ()) -> DataFrame:
        """Read all committed versions, or those earlier than ``before``, filtered by any keys in ``only``."""
        before = self.next_version() if before is None else before
        if not before:
            return storage.create_empty_df(self.spark, self.schema)
        versions = storage.read_parquet(
            self.spark, self.path, StructType([*self.schema, *columns(version=BIGINT)])
        )
        return _filter_by_keys(versions.filter(F.col("version") < before), only).select(
            *self.schema.names
        )

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as the given version and return the written rows."""
        return self._write(df, VERSION, version)


@dataclass(frozen=True)
class UpsertTable(_VersionedTable):
    """A versioned table in which each version upserts rows by their non-null ``keys``.

    A full snapshot, sorted by key, is also written every ``snapshot_every`` versions. This bounds the number of
    directories merged on read and enables file skipping for filters on the first key. Cleanup of older directories is
    left to the storage retention policy.
    """

    keys: Sequence[str]
    snapshot_every: int = 32

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UpsertTable":
        """Open the table at ``path``, loading its schema and keys from the stored metadata."""
        metadata = storage.read_json(spark, f"{path}/{LAYOUT}")
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    def read(self, before: int | None = None, only: Keys = ()) -> DataFrame:
        """Read the latest row per key, optionally limited to versions earlier than ``before`` and keys in ``only``."""
        version_dfs = self._layers(self.next_version() if before is None else before)
        if not version_dfs:
            return storage.create_empty_df(self.spark, self.schema)
        df = _filter_by_keys(reduce(DataFrame.union, version_dfs), only)
        if len(version_dfs) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.select(*self.schema.names)

    def upsert(self, updates: DataFrame, version: int) -> DataFrame:
        """Write ``updates`` as the given version and return the written rows. Expects at most one row per key."""
        if version == 0:
            metadata = {"schema": self.schema.jsonValue(), "keys": list(self.keys)}
            storage.write_json(self.spark, metadata, f"{self.path}/{LAYOUT}")
        written = self._write(updates, VERSION, version)
        if (version + 1) % self.snapshot_every == 0:
            unchanged = self.read(before=version).join(
                written, list(self.keys), "left_anti"
            )
            self._write(
                written.unionByName(unchanged).orderBy(*self.keys), SNAPSHOT, version
            )
        return written

    def _layers(self, before: int) -> list[DataFrame]:
        """Read each version earlier than ``before``, back to the latest snapshot, adding a ``_version`` column."""
        version_dfs = []
        for version in reversed(range(before)):
            prefix = SNAPSHOT if self._has(SNAPSHOT, version) else VERSION
            df = storage.read_parquet(
                self.spark, self._folder(prefix, version), self.schema
            )
            version_dfs.append(df.withColumn("_version", F.lit(version)))
            if prefix == SNAPSHOT:
                break
        return version_dfs


def _filter_by_keys(df: DataFrame, only: Keys) -> DataFrame:
    """Semi-join ``df`` with each DataFrame in ``only``, after a range filter on its first key column.

    Dates and order IDs increase over time, so the range filter lets Parquet skip most old files.
    """
    for keys in map(rereadable, [only] if isinstance(only, DataFrame) else only):
        first_key = keys.columns[0]
        min_key, max_key = keys.agg(F.min(first_key), F.max(first_key)).first()
        df = df.filter(F.col(first_key).between(F.lit(min_key), F.lit(max_key))).join(
            keys, keys.columns, "left_semi"
        )
    return df
