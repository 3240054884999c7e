"""Convert texts to bags of hashed character n-grams in Python workers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.blocks import (
    Words,
    rebatch_by_weight,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

BUCKET_BITS = 21
SUBWORD_LENGTHS = range(3, 7)
BYTES_PER_STEP = 500_000
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordBags:
    """Tokenized texts and the hashed subwords of their distinct words.

    For each subword, ``buckets`` holds its hash bucket and ``owners`` the index of the distinct word it came from.
    """

    words: Words
    owners: np.ndarray
    buckets: np.ndarray

    @classmethod
    def in_steps(cls, texts: pa.Array) -> Iterator["SubwordBags"]:
        """Yield bags for consecutive batches of ``texts``, each small enough for its subwords to fit in memory."""
        texts = texts.fill_null("")
        batch = pa.record_batch({"text": texts, "n_bytes": pc.binary_length(texts)})
        return (
            cls.of(chunk["text"])
            for chunk in rebatch_by_weight([batch], "n_bytes", BYTES_PER_STEP)
        )

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "SubwordBags":
        """Build bags from lowercased, space-padded words, treating non-alphanumeric characters as spaces."""
        words = Words.of_texts(texts)
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words.distinct).cast(pa.string()), "", " "
        )
        code_points = np.frombuffer(
            "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        is_space = ~np.char.isalnum(code_points.view("U1"))
        code_points = np.where(is_space, ord(" "), code_points).astype(np.uint64)
        word_indices = get_parent_indices(pc.utf8_length(padded).to_numpy())

        hashes = code_points * HASH_MULTIPLIER
        is_valid = np.ones(len(code_points), bool)
        buckets = np.full((len(code_points), len(SUBWORD_LENGTHS)), -1, np.int32)
        for length in range(2, SUBWORD_LENGTHS.stop):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * HASH_MULTIPLIER
            # A subword may start or end with a space, but must not contain interior spaces.
            is_valid = (
                is_valid[:-1] & ~is_space[length - 2 : -1]
                if length > 2
                else is_valid[:-1]
            )
            if length in SUBWORD_LENGTHS:
                bucket_ids = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
                buckets[: len(bucket_ids), SUBWORD_LENGTHS.index(length)] = np.where(
                    is_valid, bucket_ids, -1
                )
        valid_indices = np.flatnonzero(buckets >= 0)
        return cls(
            words,
            word_indices[valid_indices // len(SUBWORD_LENGTHS)],
            buckets.ravel()[valid_indices],
        )

    @property
    def n_texts(self) -> int:
        return len(self.words.n_per_text)

    def sums(self, values: np.ndarray | None) -> np.ndarray:
        """Sum ``values`` (aligned with ``buckets``) over each text's subwords. If None, count the subwords instead."""
        word_sums = np.bincount(self.owners, values, len(self.words.distinct))
        return np.bincount(
            get_parent_indices(self.words.n_per_text),
            word_sums[self.words.codes],
            self.n_texts,
        )

    def counts(
        self, mask: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of text index, bucket and count for the ``buckets`` selected by ``mask``."""
        buckets = self.buckets[mask]
        n_per_word = np.bincount(self.owners[mask], minlength=len(self.words.distinct))
        lengths = n_per_word[self.words.codes]
        token_buckets = buckets[
            concat_ranges(lengths_to_offsets(n_per_word)[self.words.codes], lengths)
        ]
        packed_keys = (
            np.repeat(get_parent_indices(self.words.n_per_text), lengths) << BUCKET_BITS
            | token_buckets
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return (
            packed_keys >> BUCKET_BITS,
            packed_keys & ((1 << BUCKET_BITS) - 1),
            counts,
        )
