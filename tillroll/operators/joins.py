"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.limits import MAX_BASKET_ROWS, HOT_KEY_ROWS
from tillroll.sources.storage import create_small_df
from tillroll.workspace import (
    fits_broadcast,
    materialize,
    rereadable,
    size_in_bytes,
    repartition_by_keys,
)

Transform = Callable[[DataFrame], DataFrame]

# Any key outside this many most frequent keys holds under 0.01% of the rows and is shuffled normally.
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 100
# If the dimension rows for hot keys exceed this size, fall back to Spark's adaptive skew join.
MAX_HOT_BYTES = 64 * 1024 * 1024
TILE_COLUMNS = ("_tile_row", "_tile_column")


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, with many rows per key, to a ``dimension`` with one or a few rows per key.

    Broadcast the dimension if it fits the broadcast threshold. Otherwise, broadcast only its hot-key rows,
    so that facts with hot keys avoid the shuffle while the remaining facts use a shuffle join.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not fits_broadcast(dimension):
        dimension = rereadable(dimension)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)

    facts = rereadable(facts)
    hot_keys = _HotKeys.of(facts, keys)
    if hot_keys is None:
        return facts.join(dimension, keys, how)
    hot_dimension = materialize(hot_keys.rows_of(dimension))
    if size_in_bytes(hot_dimension) <= MAX_HOT_BYTES:
        hot_dimension = F.broadcast(hot_dimension)
    return (
        hot_keys.other_rows_of(facts)
        .join(dimension, keys, how)
        .union(hot_keys.rows_of(facts).join(hot_dimension, keys, how))
    )


def apply_with_skew_handling(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``hot`` to skewed groups, then union the results."""
    df = rereadable(df)
    hot_keys = _HotKeys.of(df, keys)
    if hot_keys is None:
        return ordinary(df)
    return ordinary(hot_keys.other_rows_of(df)).unionByName(hot(hot_keys.rows_of(df)))


@dataclass(frozen=True)
class _HotKeys:
    """Up to ``MAX_HOT_KEYS`` keys with too many rows for one task, stored as hashes so that null keys also match."""

    digest: Column
    digests: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "_HotKeys | None":
        """Detect hot keys from a sample. Misclassifying a key affects performance, not correctness."""
        threshold = HOT_KEY_ROWS.of(df)
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
        key_hash = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in keys)
        )
        counts = df.sample(fraction, seed=0).groupBy(key_hash.alias("_hot")).count()
        hot_hashes = (
            counts.filter(F.col("count") > threshold * fraction)
            .orderBy(F.desc("count"))
            .select("_hot")
        )
        top_hashes = hot_hashes.take(MAX_HOT_KEYS)
        return (
            cls(key_hash, create_small_df(df.sparkSession, top_hashes, "_hot bigint"))
            if top_hashes
            else None
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self.digests), self.digest == F.col("_hot"), "left_semi"
        )

    def other_rows_of(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self.digests), self.digest == F.col("_hot"), "left_anti"
        )


def tile_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the groups shared by two DataFrames into tiles of about ``tile_size`` by ``tile_size`` rows.

    Both are returned with ``TILE_COLUMNS`` added. Each left-right row pair in a group appears in exactly one tile.
    Rows should be distinct, since they are assigned to tiles by hash.
    """
    tile_row, tile_column = TILE_COLUMNS
    left, right = rereadable(left), rereadable(right)
    tagged = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes = tagged.groupBy(*keys).agg(
        F.ceil(F.count_if("_left") / tile_size).alias("_n_rows"),
        F.ceil(F.count_if(~F.col("_left")) / tile_size).alias("_n_columns"),
    )
    large_groups = materialize(grid_sizes.filter("greatest(_n_rows, _n_columns) > 1"))

    def assign_tiles(
        df: DataFrame,
        salt_col: str,
        n_salts_col: str,
        replica_col: str,
        n_replicas_col: str,
    ) -> DataFrame:
        sized_df = (
            lookup_join(df, large_groups, keys, "left")
            .fillna(1, [n_salts_col, n_replicas_col])
            .filter(F.col(n_replicas_col) > 0)
        )
        return sized_df.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(n_salts_col)).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(n_replicas_col) - 1)).alias(
                replica_col
            ),
        )

    return assign_tiles(
        left, tile_row, "_n_rows", tile_column, "_n_columns"
    ), assign_tiles(right, tile_column, "_n_columns", tile_row, "_n_rows")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, splitting large groups across multiple tasks."""
    join_keys = [*keys, *TILE_COLUMNS]
    left_tiles, right_tiles = tile_groups(left, right, keys, MAX_BASKET_ROWS.of(left))
    return (
        repartition_by_keys(left_tiles, *join_keys)
        .join(repartition_by_keys(right_tiles, *join_keys), join_keys)
        .drop(*TILE_COLUMNS)
    )
