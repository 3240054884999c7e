"""Reversible mappings from user and item ids of any type to dense 32-bit indices."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.factorization import ITEM, USER
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import number_rows
from tillroll.sources import storage
from tillroll.workspace import fits_broadcast, map_concurrently, materialize, rereadable

FOLDERS = {USER: "user_ids", ITEM: "item_ids"}


@dataclass(frozen=True)
class IdMaps:
    """Two persisted tables that map source ids to the indices ``user_id_int`` and ``item_id_int``."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, user_col: str, item_col: str, folder: str
    ) -> "IdMaps":
        """Index the non-null user and item ids from 0 in ascending order, overwriting the maps in ``folder``."""
        source_cols = {USER: user_col, ITEM: item_col}

        def build_map(index_col: str) -> DataFrame:
            ids = df.select(source_cols[index_col]).dropna().distinct()
            return storage.write_parquet(
                number_rows(ids, source_cols[index_col], index_col),
                f"{folder}/{FOLDERS[index_col]}",
            )

        return cls(*map_concurrently(df.sparkSession, build_map, FOLDERS))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "IdMaps":
        """Load the maps stored in ``folder``."""
        paths = [
            storage.require_complete_write(spark, f"{folder}/{name}", "temporal_split")
            for name in FOLDERS.values()
        ]
        return cls(
            *map_concurrently(spark, lambda path: spark.read.parquet(path), paths)
        )

    @staticmethod
    def exist(spark: SparkSession, folder: str) -> bool:
        """Return whether both maps have been fully written to ``folder``."""
        return all(
            storage.is_write_complete(spark, f"{folder}/{name}")
            for name in FOLDERS.values()
        )

    def extend(self, df: DataFrame, folder: str) -> "IdMaps":
        """Assign the next indices to new ids in ``df`` and append them to these maps' ``folder``."""

        def extend_map(id_map: DataFrame) -> DataFrame:
            source_col, index_col = id_map.columns
            new_ids = (
                df.select(source_col)
                .dropna()
                .distinct()
                .join(id_map, source_col, "left_anti")
            )
            next_index = id_map.agg(F.coalesce(F.max(index_col) + 1, F.lit(0))).first()[
                0
            ]
            path = f"{folder}/{FOLDERS[index_col]}"
            number_rows(
                materialize(new_ids), source_col, index_col, next_index
            ).write.parquet(path, mode="append")
            return storage.read_parquet(df.sparkSession, path, id_map.schema)

        return IdMaps(
            *map_concurrently(df.sparkSession, extend_map, [self.users, self.items])
        )

    def encode(self, df: DataFrame, all_known: bool = False) -> DataFrame:
        """Replace user and item ids with their indices, dropping rows with an unknown id.

        Set ``all_known`` for a cheaper join when every non-null id is mapped, as in the data the maps were built from.
        """
        if all_known:
            return encode_known_ids(encode_known_ids(df, self.users), self.items)
        for id_map in (self.users, self.items):
            source_col = id_map.columns[0]
            df = lookup_join(df, id_map, source_col).drop(source_col)
        return df

    def decode(
        self, df: DataFrame, index_cols: Collection[str] = (USER, ITEM)
    ) -> DataFrame:
        """Replace ``index_cols`` with their source ids."""
        for id_map in (self.users, self.items):
            if id_map.columns[1] in index_cols:
                df = _decode_ids(df, id_map)
        return df


def _decode_ids(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace indices with source ids. To cut shuffle, prefilter a large map if the used indices can be broadcast."""
    index_col = id_map.columns[1]
    if not fits_broadcast(id_map):
        df = rereadable(df)
        used_indices = materialize(df.select(index_col).distinct())
        if fits_broadcast(used_indices):
            id_map = id_map.join(F.broadcast(used_indices), index_col, "left_semi")
    return lookup_join(df, id_map, index_col).drop(index_col)


def encode_known_ids(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace ids with indices from a persisted ``id_map`` that covers every id in ``df``, dropping null ids.

    String ids are joined on their hash to reduce shuffle size, unless the map has a hash collision.
    """
    source_col, index_col = id_map.columns
    if dict(id_map.dtypes)[source_col] == "string":
        hashed_map = materialize(
            id_map.select(F.xxhash64(source_col).alias(source_col), index_col)
        )
        if hashed_map.groupBy(source_col).count().filter("count > 1").isEmpty():
            df = df.dropna(subset=[source_col]).withColumn(
                source_col, F.xxhash64(source_col)
            )
            id_map = hashed_map
    return lookup_join(df, id_map, source_col).drop(source_col)
