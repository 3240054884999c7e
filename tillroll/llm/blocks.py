"""Helpers for Python workers that batch texts into size-bounded blocks and represent their words as NumPy arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_weight(
    batches: Iterable[pa.RecordBatch], weight_col: str, limit: int
) -> Iterator[pa.Table]:
    """Regroup rows into blocks, flushing when the ``weight_col`` sum reaches ``limit``. The last row may overshoot."""
    buffer, remaining = [], limit
    for batch in batches:
        while batch.num_rows:
            cumulative_weights = np.cumsum(batch[weight_col].to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_weights, remaining)) + 1, batch.num_rows
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - int(cumulative_weights[n_rows - 1])
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], limit
    if buffer:
        yield pa.Table.from_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow offsets: each list's start in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def get_list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    n_per_text: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.Array | pa.ChunkedArray) -> "Words":
        """Dictionary-encode pre-split texts, given as one word list per text."""
        encoded = pc.dictionary_encode(pc.list_flatten(word_lists))
        encoded = (
            encoded.combine_chunks()
            if isinstance(encoded, pa.ChunkedArray)
            else encoded
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), get_list_lengths(word_lists)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        return cls.of_lists(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        )
