"""Compute the word shingles of every distinct text, ranked by corpus frequency.

One row per shingle would be several times the size of the corpus. Instead, texts are hash-partitioned into blocks,
with an equal number of count buckets. Each block sends its counts to each bucket as one array of truncated hash keys,
and receives the totals of the repeated keys. Key collisions only inflate frequencies and cannot change which texts match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.limits import Limit
from tillroll.llm.blocks import (
    Words,
    get_list_lengths,
    lengths_to_offsets,
    get_parent_indices,
    flatten_lists,
)
from tillroll.llm.expressions import null_to_empty, text_key
from tillroll.operators.arrays import Batches

# Block size grows with the square root of the corpus size up to this cap, so a block has several keys per bucket.
MAX_BLOCK_BYTES = Limit("spark.tillroll.shingleBlockBytes", 32_000_000)
MIN_BLOCK_BYTES = 4_000_000
TEXT_BYTES_PER_ARRAY = 1000
BLOCKS_PER_TASK = 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COUNTS_SCHEMA = "bucket int, block int, keys array<int>, counts array<int>"
RANKED_SETS_SCHEMA = (
    "text_key binary, set_id long, size long, shared array<long>, novelty double"
)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``n_words`` words, after ASCII lowercasing.

    A shorter text has a single shingle of all its words, and a text without words has none.
    """
    words = Words.of_texts(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    for sequence in np.split(
        hashes[words.codes], lengths_to_offsets(words.n_per_text)[1:-1]
    ):
        width = min(n_words, len(sequence))
        shingles = sequence[: len(sequence) - width + 1]
        for shift in range(1, width):
            shingles = (shingles ^ (shingles >> 29)) * HASH_MULTIPLIER + sequence[
                shift : shift + len(shingles)
            ]
        shingles = np.sort(shingles.view(np.int64))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def ranked_shingle_sets(
    docs: DataFrame, n_bytes: int, n_words: int, threshold_pct: int
) -> DataFrame:
    """Return a ranked set (see ``set_families``) per ``text_key`` of ``docs``, whose texts total about ``n_bytes``.

    ``shared`` is null for a set with too few repeated shingles to reach ``threshold_pct`` with any other set.
    """
    block_bytes = min(
        max(math.isqrt(n_bytes * TEXT_BYTES_PER_ARRAY), MIN_BLOCK_BYTES),
        MAX_BLOCK_BYTES.of(docs),
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counter = _ShingleCounter(
        max(math.ceil(n_bytes / block_bytes), n_partitions), n_words, threshold_pct
    )
    n_tasks = max(math.ceil(counter.n_blocks / BLOCKS_PER_TASK), n_partitions)
    texts = docs.select(
        text_key("text").alias("text_key"), null_to_empty("text").alias("text")
    )
    texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("text_key"), F.lit(counter.n_blocks)).cast("int")
    )

    def dedupe_within_batches(batches: Batches) -> Batches:
        return map(_dedupe_by_text_key, batches)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin: they are few and equally sized, so hashing would cause skew."""
        return df.repartitionById(n_tasks, id_col).groupBy(id_col)

    blocks = repartition_and_group(
        texts.mapInArrow(
            dedupe_within_batches, "text_key binary, text string, block int"
        ),
        "block",
    )
    counts = blocks.applyInArrow(lambda rows: counter.count_block(rows), COUNTS_SCHEMA)
    totals = repartition_and_group(counts, "bucket").applyInArrow(
        lambda rows: counter.total_bucket(rows), COUNTS_SCHEMA
    )
    cogrouped = blocks.cogroup(repartition_and_group(totals, "block"))
    return cogrouped.applyInArrow(
        lambda rows, block_totals: counter.rank_block(rows, block_totals),
        RANKED_SETS_SCHEMA,
    )


def _dedupe_by_text_key(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
    return rows.take(
        pc.index_in(pc.unique(rows["text_key"]), value_set=rows["text_key"])
    )


def _build_counts_table(
    buckets: ArrayLike,
    blocks: ArrayLike,
    lengths: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build a ``COUNTS_SCHEMA`` table. Counts are capped at the int32 maximum, where a key ranks last anyway."""
    counts = np.minimum(counts, np.iinfo(np.int32).max)
    list_arrays = [
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), values.astype(np.int32))
        for values in (keys, counts)
    ]
    id_arrays = [np.asarray(values, np.int32) for values in (buckets, blocks)]
    return pa.table(
        [*id_arrays, *list_arrays], ["bucket", "block", "keys", "counts"]
    ).filter(lengths > 0)


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles in three stages: count per block of texts, sum per bucket of keys, then rank per block."""

    n_blocks: int
    n_words: int
    percent: int

    def count_block(self, texts: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            list(shingle_sets(_dedupe_by_text_key(texts)["text"], self.n_words))
        )
        keys, counts = np.unique(self._short_keys(shingles), return_counts=True)
        buckets, lengths = np.unique(keys >> 32, return_counts=True)
        return _build_counts_table(
            buckets,
            np.full(len(buckets), texts["block"][0].as_py()),
            lengths,
            keys,
            counts,
        )

    def total_bucket(self, rows: pa.Table) -> pa.Table:
        keys = flatten_lists(rows["keys"])
        _, key_indices = np.unique(keys, return_inverse=True)
        totals = np.bincount(key_indices, flatten_lists(rows["counts"]))[key_indices]
        is_repeated = totals > 1
        lengths = np.bincount(
            get_parent_indices(get_list_lengths(rows["keys"]))[is_repeated],
            minlength=rows.num_rows,
        )
        return _build_counts_table(
            rows["bucket"],
            rows["block"],
            lengths,
            keys[is_repeated],
            totals[is_repeated],
        )

    def rank_block(self, texts: pa.Table, totals: pa.Table) -> pa.Table:
        texts = _dedupe_by_text_key(texts).sort_by("text_key")
        sets = list(shingle_sets(texts["text"], self.n_words))
        sizes = np.array([len(shingles) for shingles in sets])
        frequencies = np.split(
            self._frequencies(np.concatenate(sets), totals),
            lengths_to_offsets(sizes)[1:-1],
        )
        shared, novelty = zip(*map(self._rank, sets, frequencies))
        return pa.table(
            {
                "text_key": texts["text_key"],
                "set_id": (texts["block"][0].as_py() << 32) + np.arange(len(sets)),
                "size": sizes,
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "novelty": pa.array(novelty, pa.float64()),
            }
        )

    def _short_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Pack the bucket id into the upper 32 bits and the key within the bucket into the lower 32 bits."""
        return ((shingles >> 32) % self.n_blocks) << 32 | (shingles & 0xFFFFFFFF)

    def _frequencies(self, shingles: np.ndarray, totals: pa.Table) -> np.ndarray:
        buckets = np.repeat(
            totals["bucket"].to_numpy().astype(np.int64),
            get_list_lengths(totals["keys"]),
        )
        repeated_keys = pa.array(
            buckets << 32 | flatten_lists(totals["keys"]).view(np.uint32)
        )
        key_indices = pc.index_in(self._short_keys(shingles), value_set=repeated_keys)
        return (
            pa.array(flatten_lists(totals["counts"]))
            .take(key_indices)
            .fill_null(1)
            .to_numpy()
        )

    def _rank(
        self, shingles: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray | None, float | None]:
        n_shared = np.count_nonzero(frequencies > 1)
        if n_shared == 0 or n_shared * 100 < len(shingles) * self.percent:
            return None, None
        return shingles[np.argsort(frequencies, kind="stable")][-n_shared:], float(
            np.mean(1 / frequencies)
        )
