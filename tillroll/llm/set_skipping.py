"""Task-local index- and answer-level skipping for exact set similarity joins (Wang, Qin, Lin, Zhang and Chang, 2017)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa

from tillroll.llm.blocks import get_list_lengths, get_parent_indices, flatten_lists
from tillroll.llm.set_families import meets_jaccard_threshold

TOKENS_PER_PRODUCT = 2048


def scan_posting_list(
    entries: Sequence[tuple[int, int, int]], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Index-level skipping: yield the id pairs in a token's posting list that could match with it as first common token.

    Entries are sorted (size, position, id) tuples. Entries of equal size form a block in which the number of remaining
    tokens never increases, so the scan of a block stops at the first entry that has too few.
    """
    blocks = [
        (size, list(block))
        for size, block in groupby(entries, key=lambda entry: entry[0])
    ]
    for block_index, (size, block) in enumerate(blocks):
        for _, position, entry_id in block:
            for other_size, other_block in blocks[block_index:]:
                if not meets_jaccard_threshold(
                    size - position, size, other_size, threshold_pct
                ):
                    break
                candidates = takewhile(
                    lambda other: meets_jaccard_threshold(
                        other_size - other[1], size, other_size, threshold_pct
                    ),
                    other_block,
                )
                yield from (
                    (min(entry_id, other_id), max(entry_id, other_id))
                    for _, _, other_id in candidates
                    if other_id != entry_id
                )


@dataclass(frozen=True)
class Variants:
    """Sets delta-encoded against one base: sign 1 marks a token added to the base, and sign -1 a removed token."""

    base: np.ndarray
    set_ids: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, chunk: pa.StructScalar) -> "Variants":
        """Build an instance from a struct of the ``base`` and its ``members``."""
        members = chunk["members"].values
        deltas = [members.field("added"), members.field("removed")]
        tokens = [flatten_lists(lists) for lists in deltas]
        return cls(
            chunk["base"].values.to_numpy(),
            members.field("set_id").to_numpy(),
            members.field("size").to_numpy(),
            np.concatenate(
                [get_parent_indices(get_list_lengths(lists)) for lists in deltas]
            ),
            np.concatenate(tokens),
            np.repeat([1, -1], [len(part) for part in tokens]),
        )

    def overlaps(self, other: "Variants") -> np.ndarray:
        """Answer-level skipping: return the matrix of overlaps between these sets and those of ``other``.

        Only the two bases are intersected. This base's overlaps are derived from the deltas of ``other``, and each
        variant's overlaps from those of its base and its own delta.
        """
        base_overlaps = len(
            np.intersect1d(self.base, other.base, assume_unique=True)
        ) + other._gains(self.base)
        overlap_matrix = base_overlaps + self._gains(other.base)[:, None]
        changed_in_both = np.intersect1d(self.tokens, other.tokens)
        for start in range(0, len(changed_in_both), TOKENS_PER_PRODUCT):
            tokens = changed_in_both[start : start + TOKENS_PER_PRODUCT]
            overlap_matrix += (
                self._sign_matrix(tokens) @ other._sign_matrix(tokens).T
            ).astype(np.int64)
        return overlap_matrix

    def _gains(self, other: np.ndarray) -> np.ndarray:
        """Return each variant's overlap with ``other`` minus the base's overlap with it."""
        return np.bincount(
            self.owners, self.signs * np.isin(self.tokens, other), len(self.sizes)
        ).astype(np.int64)

    def _sign_matrix(self, tokens: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(self.sizes), len(tokens)), np.float32)
        mask = np.isin(self.tokens, tokens)
        signs[self.owners[mask], np.searchsorted(tokens, self.tokens[mask])] = (
            self.signs[mask]
        )
        return signs


def find_spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a spanning forest of the bipartite graph given by a boolean matrix."""
    adjacency_by_side = (adjacency, adjacency.T)
    unvisited = (adjacency.any(axis=1), adjacency.any(axis=0))
    forest = []
    for root in np.flatnonzero(unvisited[0]):
        stack = [(0, root)] if unvisited[0][root] else []
        unvisited[0][root] = False
        while stack:
            side, node = stack.pop()
            neighbors = np.flatnonzero(
                adjacency_by_side[side][node] & unvisited[1 - side]
            )
            unvisited[1 - side][neighbors] = False
            stack += [(1 - side, neighbor) for neighbor in neighbors]
            forest += [
                (neighbor, node) if side else (node, neighbor) for neighbor in neighbors
            ]
    rows, columns = np.array(forest, np.int64).reshape(-1, 2).T
    return rows, columns
