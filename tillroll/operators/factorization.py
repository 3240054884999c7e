"""Non-negative matrix factorization for implicit feedback using ALS (Hu, Koren and Volinsky, 2008).

Users and items are hash-partitioned into a few large blocks, and the ratings between two blocks form a tile. Tiles stay
in place across iterations. Only factor vectors are shuffled, once per destination block regardless of rating count.

An id's normal equations are sums over its ratings, so the ratings of a hot id are spread across all blocks and the
partial sums are combined afterwards. Partitioning affects only the order of summation.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.limits import MAX_FACTOR_VALUES
from tillroll.operators.arrays import Batches, sum_arrays, to_list_array, to_matrix
from tillroll.operators.joins import apply_with_skew_handling, lookup_join
from tillroll.workspace import (
    materialize,
    release_materialized,
    rereadable,
    repartition_by_keys,
)

USER, ITEM = "user_id_int", "item_id_int"

# Use one block per core, or more if a block (held by one task) or a tile (stored as one row) would exceed these sizes.
PAIRS_PER_BLOCK = 6_000_000
PAIRS_PER_TILE = 500_000
IDS_PER_STEP, PAIRS_PER_STEP = 1024, 16_384
# Materialize the factors at this interval to bound the query plan and the recomputation after an executor failure.
ITERATIONS_PER_PLAN = 5
# Block pivoting almost always converges within this many steps. The fallback, single pivoting, always converges.
FULL_EXCHANGES = 8
TOLERANCE = 1e-10
# Sentinel destination block for messages that carry the final factors.
RESULT_ADDRESS = -1
BLOCKS = ["first_block", "second_block"]
PAIR = ["first", "second", "first_is_hot", "second_is_hot"]


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for ALS training."""

    n_factors: int = 10
    regularisation: float = 0.01
    alpha: float = 1.0
    iterations: int = 5
    seed: int = 42


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class TiledRatings:
    """Rating tiles partitioned by user block and by item block, reusable across model fits."""

    users: "_Side"
    items: "_Side"


@contextmanager
def tiled(ratings: DataFrame | TiledRatings) -> Iterator[TiledRatings]:
    """Tile integer-encoded ``ratings`` and persist them on executor disks for the duration of the context."""
    if isinstance(ratings, TiledRatings):
        yield ratings
        return
    tiles, n_blocks = _build_tiles(ratings.withColumn("n", F.lit(1)), USER, ITEM)
    sides = [
        _Side.of(tiles, n_blocks, *side_cols)
        for side_cols in (("first", "second"), ("second", "first"))
    ]
    try:
        for side in sides:
            side.tiles.persist(StorageLevel.DISK_ONLY).count()
        yield TiledRatings(*sides)
    finally:
        for side in sides:
            side.tiles.unpersist()
        release_materialized(tiles)


def fit_factors(
    ratings: DataFrame | TiledRatings, settings: AlsSettings
) -> tuple[DataFrame, DataFrame]:
    """Fit user and item ``features`` to integer-encoded ``ratings``. Duplicate rows all contribute."""
    n_iterations = max(settings.iterations, 1)
    with tiled(ratings) as sides:
        item_messages = sides.items.solved_for_drawn(
            sides.users.ids(), settings, is_result=n_iterations == 1
        )
        for iteration in range(1, n_iterations):
            if iteration % ITERATIONS_PER_PLAN == 0:
                item_messages = materialize(item_messages)
            user_messages = sides.users.solved(item_messages, settings)
            item_messages = sides.items.solved(
                user_messages, settings, is_result=iteration + 1 == n_iterations
            )
        item_messages = materialize(item_messages)
        user_messages = materialize(
            sides.users.solved(item_messages, settings, is_result=True).where(
                f"block = {RESULT_ADDRESS}"
            )
        )
    return _extract_factors(user_messages, USER, settings), _extract_factors(
        item_messages, ITEM, settings
    )


def aggregate_ratings(ratings: DataFrame, user: str, item: str) -> DataFrame:
    """Return one row per user-item pair with its rating count ``n`` and summed ``rating``."""
    return ratings.groupBy(user, item).agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating")
    )


def solve_factors(
    totals: DataFrame, side: str, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve ``features`` for the ``side`` ids in ``aggregate_ratings`` output, holding the other side fixed."""
    other_col = fixed_factors.columns[0]
    tiles, n_blocks = _build_tiles(
        lookup_join(totals, fixed_factors.select(other_col), other_col, "left_semi"),
        side,
        other_col,
    )
    messages = _Side.of(tiles, n_blocks, "first", "second").solved_for_table(
        fixed_factors.toDF("id", "features"), settings
    )
    messages = materialize(messages.where(f"block = {RESULT_ADDRESS}"))
    factors = materialize(_extract_factors(messages, side, settings))
    release_materialized(tiles, messages)
    return factors


def _build_tiles(totals: DataFrame, first: str, second: str) -> tuple[DataFrame, int]:
    """Return materialized tiles of rating ``totals``, one per row, and the block count per side. Pairs may repeat.

    The ``first`` and ``second`` structs hold the ``block``, its distinct ``ids``, the ``hot_ids`` among them, and each
    pair's index into ``ids`` as ``places``. Likewise, ``total_places`` indexes the distinct (``n``, ``rating``) totals.
    """
    typed_df = totals.select(
        first, second, F.col("n").cast("bigint"), F.col("rating").cast("double")
    )
    totals = rereadable(typed_df.toDF("first", "second", "n", "rating"))
    n_pairs = totals.agg(
        F.approx_count_distinct(F.xxhash64("first", "second"))
    ).first()[0]
    n_cores = totals.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(n_cores, n_pairs / PAIRS_PER_BLOCK, math.sqrt(n_pairs / PAIRS_PER_TILE))
    )

    def assign_blocks(pairs: DataFrame, side: str) -> DataFrame:
        def add_block_columns(df: DataFrame, is_hot: bool) -> DataFrame:
            block = F.pmod(
                F.xxhash64("first", "second") if is_hot else F.xxhash64(side),
                F.lit(n_blocks),
            )
            return df.withColumns(
                {f"{side}_block": block.cast("int"), f"{side}_is_hot": F.lit(is_hot)}
            )

        return apply_with_skew_handling(
            pairs,
            [side],
            ordinary=lambda df: add_block_columns(df, False),
            hot=lambda df: add_block_columns(df, True),
        )

    side_fields = (
        f"{side} struct<block: int, ids: array<{dtype}>, hot_ids: array<{dtype}>, places: array<int>>"
        for side, dtype in totals.dtypes[:2]
    )
    schema = f"{', '.join(side_fields)}, n array<bigint>, rating array<double>, total_places array<int>"
    pairs = assign_blocks(assign_blocks(totals, "first"), "second")
    array_fields = (
        f"{name} array<{dict(pairs.dtypes)[name]}>" for name in (*PAIR, "n", "rating")
    )
    partial_tiles = pairs.mapInArrow(
        _build_partial_tiles,
        f"first_block int, second_block int, {', '.join(array_fields)}",
    )
    tiles = materialize(
        repartition_by_keys(partial_tiles, *BLOCKS)
        .groupBy(*BLOCKS)
        .applyInArrow(_merge_partial_tiles, schema)
    )
    release_materialized(totals)
    return tiles, n_blocks


def _build_partial_tiles(batches: Batches) -> Batches:
    """Pre-aggregate pairs in chunks of about ``PAIRS_PER_TILE``, packing each chunk into one row of arrays per tile."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= PAIRS_PER_TILE:
            yield _pack_by_tile(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _pack_by_tile(pa.Table.from_batches(buffer))


def _pack_by_tile(pairs: pa.Table) -> pa.RecordBatch:
    pairs = _aggregate_pairs(pairs, [*BLOCKS, *PAIR], order=BLOCKS)
    starts = np.flatnonzero(
        np.diff([pairs[name].to_numpy() for name in BLOCKS], prepend=-1).any(axis=0)
    )
    offsets = np.int32(np.append(starts, pairs.num_rows))
    arrays = {
        name: pa.ListArray.from_arrays(offsets, pairs[name])
        for name in (*PAIR, "n", "rating")
    }
    return pa.record_batch({name: pairs[name].take(starts) for name in BLOCKS} | arrays)


def _aggregate_pairs(
    pairs: pa.Table, keys: list[str], order: list[str]
) -> pa.RecordBatch:
    sums = pairs.group_by(keys, use_threads=False).aggregate(
        [("n", "sum"), ("rating", "sum")]
    )
    totals = (
        sums.select([*keys, "n_sum", "rating_sum"])
        .rename_columns([*keys, "n", "rating"])
        .combine_chunks()
    )
    return (
        totals.sort_by([(name, "ascending") for name in order])
        .combine_chunks()
        .to_batches()[0]
    )


def _merge_partial_tiles(pieces: pa.Table) -> pa.Table:
    unpacked = pa.table(
        {name: pc.list_flatten(pieces[name]) for name in (*PAIR, "n", "rating")}
    )
    pairs = _aggregate_pairs(unpacked, PAIR, order=["first", "second"])

    def encode_side(side: str) -> pa.Array:
        encoded_ids = pairs[side].dictionary_encode()
        hot_ids = pairs[side].filter(pairs[f"{side}_is_hot"]).unique()
        block = pieces[f"{side}_block"][:1].combine_chunks()
        fields = [
            block,
            *map(
                _to_single_row_list,
                (encoded_ids.dictionary, hot_ids, encoded_ids.indices),
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["block", "ids", "hot_ids", "places"])

    counts = pairs["n"].dictionary_encode()
    ratings = pairs["rating"].dictionary_encode()
    shape = len(counts.dictionary), len(ratings.dictionary)
    encoded = pa.array(
        np.ravel_multi_index((counts.indices, ratings.indices), shape)
    ).dictionary_encode()
    n, rating = map(
        pc.take,
        (counts.dictionary, ratings.dictionary),
        np.unravel_index(encoded.dictionary, shape),
    )
    totals = {
        "n": _to_single_row_list(n),
        "rating": _to_single_row_list(rating),
        "total_places": _to_single_row_list(encoded.indices),
    }
    return pa.table(
        {"first": encode_side("first"), "second": encode_side("second"), **totals}
    )


def _to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


@dataclass(frozen=True)
class _FixedFactors:
    """Fixed factors for solving one block. ``values / divisor`` has one vector per entry in its tiles' ``others``."""

    values: np.ndarray
    gram: np.ndarray
    divisor: float = 1.0


@dataclass(frozen=True)
class _Side:
    """The user or item view of the tiles, with one partition per ``block``. ``peer`` is the other side's block.

    Solving a side emits a message from each of its blocks to each peer block; see ``_solve_block_messages``.
    """

    tiles: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, tiles: DataFrame, n_blocks: int, side: str, other: str) -> "_Side":
        peer_exprs = (
            f"{other}.block AS peer",
            f"{other}.ids AS others",
            f"{other}.places AS other_places",
        )
        side_tiles = tiles.selectExpr(
            f"{side}.*", *peer_exprs, "n", "rating", "total_places"
        )
        return cls(
            side_tiles.repartitionById(n_blocks, "block").sortWithinPartitions("block"),
            n_blocks,
        )

    def ids(self) -> DataFrame:
        """Return this side's distinct ids. Only hot ids span multiple blocks, so only they need a shuffle."""
        regular_ids = self.tiles.select(
            "block", F.explode(F.array_except("ids", "hot_ids")).alias("id")
        ).distinct()
        return regular_ids.select("id").union(
            self.tiles.select(F.explode("hot_ids")).distinct()
        )

    def solved(
        self, messages: DataFrame, settings: AlsSettings, is_result: bool = False
    ) -> DataFrame:
        """Solve this side's factors given the ``messages`` from the other side."""

        def load_fixed_factors(tiles: pa.Table, received: pa.Table) -> _FixedFactors:
            rank = settings.n_factors
            senders = received["peer"].to_numpy()
            other_ids = pc.list_flatten(tiles["others"])
            vectors = np.zeros((len(other_ids), rank), np.float32)
            vectors_by_tile = np.split(
                vectors, np.cumsum(pc.list_value_length(tiles["others"]).to_numpy())
            )
            for row, tile_vectors in zip(
                pc.index_in(tiles["peer"], received["peer"]).to_pylist(),
                vectors_by_tile,
            ):
                _unpack_message(received, row, tile_vectors)
            hot_ids, hot_vectors = _solve_hot_vectors(received, settings)
            hot_indices = pc.index_in(other_ids, hot_ids)
            vectors[hot_indices.is_valid().to_numpy()] = hot_vectors[
                hot_indices.drop_null().to_numpy()
            ]
            gram = (
                to_matrix(received["gram"])[senders.argsort()]
                .sum(axis=0)
                .reshape(rank, rank)
            )
            return _FixedFactors(vectors, gram + _gram_matrix(hot_vectors))

        return self._solved(
            messages.where(f"block != {RESULT_ADDRESS}"),
            load_fixed_factors,
            settings,
            is_result,
        )

    def solved_for_drawn(
        self, other_ids: DataFrame, settings: AlsSettings, is_result: bool
    ) -> DataFrame:
        """Solve against random vectors of roughly unit norm, hashed from id and seed so they need no shuffle."""
        rank = settings.n_factors
        divisor = 2.0**31 * math.sqrt(settings.n_factors / 3)

        def init_vector(other: Column) -> Column:
            return F.array(
                *(F.hash(other, F.lit(i), F.lit(settings.seed)) for i in range(rank))
            )

        initial_factors = other_ids.select(init_vector(F.col("id")))
        gram = sum_arrays(
            initial_factors.toDF("drawn"),
            lambda batch: _gram_matrix(to_matrix(batch["drawn"]) / divisor),
            (rank, rank),
        )

        def load_fixed_factors(tiles: pa.Table, _: None) -> _FixedFactors:
            return _FixedFactors(
                pc.list_flatten(tiles["drawn"]).to_numpy().reshape(-1, rank),
                gram,
                divisor,
            )

        solve, schema = self._solver(load_fixed_factors, settings, is_result)
        blocks = self.tiles.withColumn(
            "drawn", F.flatten(F.transform("others", init_vector))
        ).groupBy("block")
        return blocks.applyInArrow(lambda tiles: solve(tiles, None), schema)

    def solved_for_table(
        self, fixed_factors: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        """Solve this side's factors given a DataFrame of the other side's ``id`` and ``features``."""
        rank = settings.n_factors
        gram = sum_arrays(
            fixed_factors,
            lambda batch: _gram_matrix(to_matrix(batch["features"])),
            (rank, rank),
        )

        def load_fixed_factors(
            tiles: pa.Table, block_factors: pa.Table
        ) -> _FixedFactors:
            indices = pc.index_in(
                pc.list_flatten(tiles["others"]).cast(block_factors["id"].type),
                block_factors["id"],
            ).to_numpy()
            return _FixedFactors(
                pc.list_flatten(block_factors["features"])
                .to_numpy()
                .reshape(-1, rank)[indices],
                gram,
            )

        required_ids = self.tiles.select("block", F.explode("others").alias("id"))
        block_factors = required_ids.join(
            (
                F.broadcast(fixed_factors)
                if fixed_factors.count() * rank <= MAX_FACTOR_VALUES.of(fixed_factors)
                else fixed_factors
            ),
            "id",
        )
        return self._solved(block_factors, load_fixed_factors, settings, is_result=True)

    def _solved(
        self,
        inputs: DataFrame,
        load_fixed_factors: Callable,
        settings: AlsSettings,
        is_result: bool,
    ) -> DataFrame:
        partitioned_inputs = inputs.withColumnRenamed(
            "block", "address"
        ).repartitionById(self.n_blocks, "address")
        blocks = self.tiles.groupBy("block").cogroup(
            partitioned_inputs.groupBy("address")
        )
        return blocks.applyInArrow(
            *self._solver(load_fixed_factors, settings, is_result)
        )

    def _solver(
        self, load_fixed_factors: Callable, settings: AlsSettings, is_result: bool
    ) -> tuple[Callable, StructType]:
        """Return the Arrow function that solves one block using ``load_fixed_factors``, and its output schema."""
        ids_type = dict(self.tiles.dtypes)["ids"]
        n_blocks = self.n_blocks
        schema = StructType.fromDDL(
            f"block int, peer int, is_filled binary, filled binary, ids {ids_type}, hot_ids {ids_type}, "
            "hot_sums array<double>, unrated array<double>, gram array<double>"
        )
        arrow_schema = to_arrow_schema(schema)

        def solve(tiles: pa.Table, inputs: pa.Table) -> pa.Table:
            if not tiles.num_rows:
                return arrow_schema.empty_table()
            messages = _solve_block_messages(
                tiles,
                load_fixed_factors(tiles, inputs),
                range(RESULT_ADDRESS if is_result else 0, n_blocks),
                settings,
            )
            return pa.Table.from_batches(
                [pa.record_batch(message, schema=arrow_schema) for message in messages]
            )

        return solve, schema


def _solve_block_messages(
    tiles: pa.Table,
    fixed_factors: _FixedFactors,
    addresses: range,
    settings: AlsSettings,
) -> Iterator[list]:
    """Solve one block and yield a message per destination with the vectors for the tile they share.

    Both blocks know a tile's ids, so only the ``RESULT_ADDRESS`` message includes them. Factors are sparse, so only
    nonzero values are sent. Vectors of hot ids stay zero; every message carries this block's partial sums instead.
    """
    encoded = pc.list_flatten(tiles["ids"]).combine_chunks().dictionary_encode()
    ids = encoded.dictionary
    rows_by_tile = np.split(
        encoded.indices.to_numpy(),
        np.cumsum(pc.list_value_length(tiles["ids"]).to_numpy())[:-1],
    )
    is_hot = pc.is_in(ids, pc.list_flatten(tiles["hot_ids"]).combine_chunks()).to_numpy(
        zero_copy_only=False
    )

    vectors = np.zeros((len(ids), settings.n_factors), np.float32)
    hot_rows = []
    hot_sums = []
    for rows, sums in _build_normal_equations(
        tiles, rows_by_tile, fixed_factors, settings
    ):
        hot_mask = is_hot[rows]
        vectors[rows[~hot_mask]] = _solve_normal_equations(
            sums[~hot_mask], fixed_factors.gram, settings
        )
        hot_rows.append(rows[hot_mask])
        hot_sums.append(sums[hot_mask].ravel())
    common_fields = (
        ids.take(np.concatenate(hot_rows)),
        np.concatenate(hot_sums),
        fixed_factors.gram.ravel(),
        _gram_matrix(vectors).ravel(),
    )

    rows_by_address = dict(zip(tiles["peer"].to_pylist(), rows_by_tile)) | {
        RESULT_ADDRESS: slice(None)
    }
    for address in addresses:
        payload = vectors[rows_by_address.get(address, slice(0))]
        packed = [np.packbits(payload != 0).tobytes()], [
            payload[payload != 0].tobytes()
        ]
        message_ids = ids if address == RESULT_ADDRESS else ids[:0]
        yield [
            [address],
            [tiles["block"][0].as_py()],
            *packed,
            *map(_to_single_row_list, (message_ids, *common_fields)),
        ]


def _unpack_message(
    messages: pa.Table | pa.RecordBatch, row: int, out: np.ndarray
) -> np.ndarray:
    """Unpack one message's sparse vectors into ``out``, which must be zero-initialized."""
    nonzero_mask = np.unpackbits(
        np.frombuffer(messages["is_filled"][row].as_py(), np.uint8), count=out.size
    )
    out[nonzero_mask.view(bool).reshape(out.shape)] = np.frombuffer(
        messages["filled"][row].as_py(), np.float32
    )
    return out


def _solve_hot_vectors(
    messages: pa.Table, settings: AlsSettings
) -> tuple[pa.Array, np.ndarray]:
    """Combine the partial sums from one message per block and return the hot ids with their solved vectors."""
    rank = settings.n_factors
    encoded = pc.list_flatten(messages["hot_ids"]).combine_chunks().dictionary_encode()
    sums = np.zeros((len(encoded.dictionary), 1 + rank + rank * rank))
    partial_sums = (
        pc.list_flatten(messages["hot_sums"]).to_numpy().reshape(-1, sums.shape[1])
    )
    np.add.at(sums, encoded.indices.to_numpy(), partial_sums)
    gram = messages["unrated"][0].values.to_numpy().reshape(rank, rank)
    return encoded.dictionary, _solve_normal_equations(sums, gram, settings).astype(
        np.float32
    )


def _extract_factors(
    messages: DataFrame, id_column: str, settings: AlsSettings
) -> DataFrame:
    """Extract ids and ``features`` from the messages sent to ``RESULT_ADDRESS``."""

    def unpack_regular_factors(batches: Batches) -> Batches:
        for batch in batches:
            for row, ids in enumerate(batch["ids"]):
                vectors = _unpack_message(
                    batch, row, np.zeros((len(ids), settings.n_factors), np.float32)
                )
                is_hot = pc.is_in(ids.values, batch["hot_ids"][row].values)
                yield pa.record_batch(
                    {id_column: ids.values, "features": to_list_array(vectors)}
                ).filter(pc.invert(is_hot))

    def solve_hot_factors(partial_sums: pa.Table) -> pa.Table:
        ids, vectors = _solve_hot_vectors(partial_sums, settings)
        return pa.table({id_column: ids, "features": to_list_array(vectors)})

    schema = f"{id_column} {messages.schema['ids'].dataType.elementType.simpleString()}, features array<float>"
    results = messages.where(f"block = {RESULT_ADDRESS}")
    hot_sums = results.where("size(hot_ids) > 0").select(
        "block", "hot_ids", "hot_sums", "unrated"
    )
    return results.mapInArrow(unpack_regular_factors, schema).union(
        hot_sums.groupBy("block").applyInArrow(solve_hot_factors, schema)
    )


def _gram_matrix(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64, copy=False)
    return vectors.T @ vectors


def _index_pairs_by_row(
    tiles: pa.Table, rows_by_tile: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pair counts per row and, in row order, each pair's indices into the flattened ``others`` and totals."""
    n_pairs = np.zeros(max(rows.max() for rows in rows_by_tile) + 1, np.int64)
    for rows, id_indices in zip(rows_by_tile, tiles["places"]):
        n_pairs[rows] += np.bincount(id_indices.values)
    next_slot, (other_indices, total_indices) = np.cumsum(n_pairs) - n_pairs, np.empty(
        (2, n_pairs.sum()), np.int32
    )
    other_offset = total_offset = 0
    for i, rows in enumerate(rows_by_tile):
        tile = {
            name: tiles[name][i].values
            for name in ("places", "others", "other_places", "n", "total_places")
        }
        order = np.argsort(tile["places"].to_numpy(), kind="stable")
        lengths = np.bincount(tile["places"])
        slots = np.repeat(
            next_slot[rows] + lengths - np.cumsum(lengths), lengths
        ) + np.arange(len(order))
        other_indices[slots] = other_offset + tile["other_places"].to_numpy()[order]
        total_indices[slots] = total_offset + tile["total_places"].to_numpy()[order]
        next_slot[rows] += lengths
        other_offset = other_offset + len(tile["others"])
        total_offset = total_offset + len(tile["n"])
    return n_pairs, other_indices, total_indices


def _build_normal_equations(
    tiles: pa.Table,
    rows_by_tile: list[np.ndarray],
    fixed_factors: _FixedFactors,
    settings: AlsSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a block's rows with their rating counts, right-hand sides and confidence-weighted Gram matrices.

    Ids with similar rating counts are grouped so that their sums can be computed by batched matrix multiplication.
    """
    rank, (n_pairs, other_indices, total_indices) = (
        settings.n_factors,
        _index_pairs_by_row(tiles, rows_by_tile),
    )
    n_ratings, ratings = (
        pc.list_flatten(tiles[name]).to_numpy() for name in ("n", "rating")
    )
    starts = np.cumsum(n_pairs) - n_pairs
    sorted_rows = np.argsort(n_pairs, kind="stable")

    for rows in np.split(
        sorted_rows, range(IDS_PER_STEP, len(sorted_rows), IDS_PER_STEP)
    ):
        sums = np.zeros((len(rows), 1 + rank + rank * rank))
        lengths = n_pairs[rows]
        offset = 0
        while offset < lengths[-1]:
            first_active = np.searchsorted(lengths, offset, side="right")
            positions = np.arange(
                offset,
                min(offset + PAIRS_PER_STEP // (len(rows) - first_active), lengths[-1]),
            )
            is_valid = positions < lengths[first_active:, None]
            pairs = starts[rows[first_active:], None] + positions * is_valid
            vectors = np.divide(
                fixed_factors.values.take(other_indices[pairs], axis=0),
                fixed_factors.divisor,
                dtype=np.float64,
            )
            n = n_ratings[total_indices[pairs]] * is_valid
            confidence = settings.alpha * ratings[total_indices[pairs]] * is_valid
            weights = np.concatenate(
                [(n + confidence)[:, :, None], confidence[:, :, None] * vectors], axis=2
            )
            sums[first_active:, 0] += n.sum(axis=1)
            sums[first_active:, 1:] += (weights.transpose(0, 2, 1) @ vectors).reshape(
                len(pairs), -1
            )
            offset += len(positions)
        yield rows, sums


def _solve_normal_equations(
    sums: np.ndarray, gram: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    """Solve for one vector per row of ``sums`` from ``_build_normal_equations``. All systems share ``gram``."""
    rank = settings.n_factors
    n_ratings, targets, weighted_grams = np.split(sums, [1, 1 + rank], axis=1)
    systems = weighted_grams.reshape(-1, rank, rank) + gram
    systems[:, range(rank), range(rank)] += (
        settings.regularisation * n_ratings + TOLERANCE
    )
    return _solve_nnls(systems, targets)


def _solve_nnls(systems: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise ``x'Ax / 2 - b'x`` over ``x >= 0`` for a batch of ``A`` and ``b`` using block principal pivoting."""
    solutions = np.zeros_like(targets)
    is_free = targets > 0
    unconverged = np.arange(len(targets))
    for step in count():
        system = systems[unconverged]
        target = targets[unconverged]
        free = is_free[unconverged]
        restricted = np.where(
            free[:, :, None] & free[:, None, :], system, np.eye(targets.shape[1])
        )
        solution = np.linalg.solve(restricted, (target * free)[:, :, None])
        gradients = (system @ solution)[:, :, 0] - target
        is_infeasible = (
            np.where(free, solution[:, :, 0], gradients / np.einsum("nii->ni", system))
            < -TOLERANCE
        )
        if step >= FULL_EXCHANGES:
            is_infeasible &= is_infeasible.cumsum(axis=1) == 1
        solutions[unconverged], is_free[unconverged] = (
            solution[:, :, 0].clip(0),
            free ^ is_infeasible,
        )
        unconverged = unconverged[is_infeasible.any(axis=1)]
        if not len(unconverged) or step > FULL_EXCHANGES + targets.shape[1] ** 2:
            return solutions
