"""Byte-level byte-pair encoding (BPE) and decoding, implemented with Spark higher-order array functions.

Texts are pre-tokenized into words with a regex and batched into blocks within each partition. Merges are stored as a
literal in the query plan and applied in rank order, once per distinct word in a block. Each text then looks up its
words' tokens by index. There is no shuffle, so frequent words and duplicate documents cannot cause skew.
"""

import base64
import math
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.limits import Limit
from tillroll.llm.blocks import (
    Words,
    rebatch_by_weight,
    lengths_to_offsets,
    get_parent_indices,
)
from tillroll.llm.corpus import select_texts
from tillroll.llm.expressions import large_literal, let
from tillroll.operators.arrays import Batches

# Bytes of text per block. Words are deduplicated per block, so larger blocks repeat less work but use more memory.
MAX_BLOCK_BYTES = Limit("spark.tillroll.encodingBlockBytes", 4_000_000)
ROW_OVERHEAD_BYTES = 64
WORDS_PER_STEP = 8192
# The pre-tokenization regex used to train the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# During merging, each token is represented by one character. Its code point is the byte value for a single byte, or
# the rank plus this offset for a longer token. A merge is then a string replacement of two characters with one.
MERGED_OFFSET = 0x10000


class BytePairCode:
    """A BPE tokenizer whose vocabulary maps each token to its rank, which is also its token ID.

    As in any trained vocabulary, every byte must be a token and every longer token a merge of two lower-ranked tokens.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self.ranks, self.pattern = ranks, pattern
        self.merges = {
            rank: _find_merge_pair(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCode":
        """Load a local ``.tiktoken`` file. Defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .split()
        )
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each document, returning its ``doc_id`` and ``token_ids`` without special tokens.

        Null and empty texts have no tokens. Each input row produces one output row, even if its ID is null or
        duplicated. The JVM's Unicode version determines which characters the pattern matches as letters or digits.
        """

        def encode_block(ids_by_word: Column) -> Column:
            def encode_document(doc_id: Column, word_indices: Column) -> Column:
                token_ids = F.flatten(
                    F.transform(word_indices, lambda index: ids_by_word[index])
                )
                return F.struct(doc_id.alias("doc_id"), token_ids.alias("token_ids"))

            return F.zip_with("doc_ids", "codes", encode_document)

        ids_by_word = F.zip_with("words", "merge_ranks", self._merged)
        return self._blocks(docs_df).select(
            F.inline_outer(let(ids_by_word, encode_block))
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token IDs to bytes. Null input returns null; an out-of-vocabulary ID raises an error."""
        base64_by_rank = {
            rank: base64.b64encode(token).decode() for token, rank in self.ranks.items()
        }
        # Casting between binary and string preserves the bytes, and strings can be joined in linear time.
        tokens = _build_rank_lookup(base64_by_rank, "binary").cast("array<string>")

        def lookup_token(token_id: Column) -> Column:
            return F.coalesce(
                F.get(tokens, token_id),
                F.raise_error(F.format_string("Unknown token id %d", token_id)),
            )

        return F.array_join(F.transform(token_ids, lookup_token), "").cast("binary")

    def _merged(self, word: Column, merge_ranks: Column) -> Column:
        """Apply merges to a word's bytes and return its token IDs. ``merge_ranks`` must be in ascending order."""

        def token_to_char(token: bytes) -> str:
            return chr(
                token[0] if len(token) == 1 else MERGED_OFFSET + self.ranks[token]
            )

        pairs = _build_rank_lookup(
            {
                rank: "".join(map(token_to_char, pair))
                for rank, pair in self.merges.items()
            },
            "string",
        )
        replacements = _build_rank_lookup(
            {rank: chr(MERGED_OFFSET + rank) for rank in self.merges}, "string"
        )
        byte_ranks = large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )

        def to_token_id(code_point: Column) -> Column:
            return F.coalesce(F.get(byte_ranks, code_point), code_point - MERGED_OFFSET)

        return F.aggregate(
            merge_ranks,
            F.decode(word, "ISO-8859-1"),
            lambda chars, rank: F.replace(chars, pairs[rank], replacements[rank]),
            lambda chars: F.transform(
                F.transform(F.split(chars, ""), F.ascii), to_token_id
            ),
        )

    def _blocks(self, docs_df: DataFrame) -> DataFrame:
        """Return one row per block: distinct ``words`` with ``merge_ranks``, and ``doc_ids`` with word ``codes``."""
        trie = _PieceIndex.of(self.ranks)
        max_block_bytes = MAX_BLOCK_BYTES.of(docs_df)

        def pack_block(block: pa.Table) -> pa.RecordBatch:
            words = Words.of_lists(block["words"])
            distinct = words.distinct.cast(pa.binary())
            chunks = (
                distinct.slice(start, WORDS_PER_STEP)
                for start in range(0, len(distinct) + 1, WORDS_PER_STEP)
            )
            columns = {
                "words": distinct,
                "merge_ranks": pa.concat_arrays(
                    [trie.ranks_within(chunk) for chunk in chunks]
                ),
                "doc_ids": block["doc_id"].combine_chunks(),
                "codes": pa.ListArray.from_arrays(
                    lengths_to_offsets(words.n_per_text), words.codes
                ),
            }
            row = [
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in columns.values()
            ]
            return pa.record_batch(row, list(columns))

        def pack_partition(batches: Batches) -> Batches:
            for block in rebatch_by_weight(batches, "n_bytes", max_block_bytes):
                # Workers are reused, and Arrow would hold memory freed by earlier tasks while the JVM needs its full heap.
                pa.default_memory_pool().release_unused()
                yield pack_block(block)

        pretokenized_df = select_texts(docs_df).select(
            "doc_id",
            F.regexp_extract_all("text", F.lit(f"(?U){self.pattern}"), 0).alias(
                "words"
            ),
            (F.octet_length("text") + ROW_OVERHEAD_BYTES).alias("n_bytes"),
        )
        schema = "words array<binary>, merge_ranks array<array<int>>, doc_ids array<long>, codes array<array<int>>"
        return pretokenized_df.mapInArrow(pack_partition, schema)


def _build_rank_lookup(values: Mapping[int, str], value_type: str) -> Column:
    """Build an array literal indexed by rank. A map is avoided because Spark map lookups are linear scans."""
    return large_literal(
        [values.get(rank) for rank in range(max(values, default=0) + 1)],
        f"array<{value_type}>",
    )


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Find the two tokens that merge into ``token`` by applying lower-ranked merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(parts[i] + parts[i + 1], math.inf), i)
            for i in range(len(parts) - 1)
        )
        if rank > ranks[token]:
            raise ValueError(
                f"The piece {token!r} is no merge of two pieces with lower ranks."
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@dataclass(frozen=True)
class _PieceIndex:
    """A token trie, used to prune the tens of thousands of merges that cannot apply to a given word.

    Nodes 0 to 255 are single bytes. Node 256 + i has incoming edge ``edges[i]``, encoded as ``parent * 256 + byte``,
    and rank ``ranks[i]``, or -1 if it is only a token prefix. Edges are sorted and end with an unmatchable sentinel.
    """

    edges: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "_PieceIndex":
        prefixes = {
            token[:length] for token in ranks for length in range(2, len(token) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                [*(bytes([byte]) for byte in range(256)), *prefixes]
            )
        }
        edges = np.array(
            [
                *(nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes),
                len(nodes) * 256,
            ]
        )
        return cls(
            edges, np.array([ranks.get(prefix, -1) for prefix in prefixes], np.int32)
        )

    def ranks_within(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the ranks of the multi-byte tokens that occur in each word, in ascending order."""
        data = np.frombuffer(
            b"".join([*words.to_numpy(zero_copy_only=False), b"\0"]), np.uint8
        )
        word_ids = np.append(get_parent_indices(pc.binary_length(words).to_numpy()), -1)
        positions = np.arange(len(data) - 1)
        nodes = data[:-1].astype(np.int64)
        matches = [np.empty(0, np.int64)]
        while len(positions):
            edge_keys = nodes * 256 + data[positions + 1]
            edge_ids = np.searchsorted(self.edges, edge_keys)
            is_match = (self.edges[edge_ids] == edge_keys) & (
                word_ids[positions + 1] == word_ids[positions]
            )
            positions = positions[is_match] + 1
            nodes = edge_ids[is_match] + 256
            ranks = self.ranks[edge_ids[is_match]]
            matches.append((word_ids[positions] << 32 | ranks)[ranks >= 0])
        pairs, _ = np.unique(np.concatenate(matches), return_counts=True)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(pairs >> 32, None, len(words))),
            pairs.astype(np.int32),
        )
