"""Exact Jaccard similarity self-join of documents on their word shingles, using set-relation skipping.

1. Identical texts are deduplicated into one set, whose shingles are ranked by corpus frequency (``shingles``).
2. Each set is delta-encoded against a highly similar base set (``set_families``). The sets that meet the similarity
   threshold with a base form one *unit*, and the remaining sets assigned to that base form another.
3. An inverted index maps prefix shingles to units. Its posting lists are blocked by set size, sorted by position and
   scanned with block skipping to generate candidate unit pairs.
4. For each candidate pair, only the base sets are intersected; member overlaps are derived from the base overlap.

A group of near-duplicates therefore needs only a few postings regardless of its size, and its members are compared in
bounded chunks. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import materialize_with_shuffle_cleanup
from tillroll.llm.expressions import nulls_last_key, null_to_empty, text_key
from tillroll.llm.set_families import (
    MAX_SETS_PER_PARTITION,
    as_percent,
    get_core_edges,
    propagate_component_minimum,
    meets_jaccard_threshold,
    prefix_postings,
    assign_base_sets,
)
from tillroll.llm.set_skipping import Variants, scan_posting_list, find_spanning_forest
from tillroll.llm.shingles import ranked_shingle_sets
from tillroll.operators.arrays import Batches, in_steps
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import dedupe_by_key
from tillroll.workspace import release_materialized

# A member with this many added or removed shingles counts as two members when sizing chunks.
CHANGES_PER_MEMBER = 256
ROW_OVERHEAD_BYTES = 64
PAIRS_PER_BATCH = 200_000


def group_near_duplicates(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two documents match if their sets of ``n_words``-word shingles have a Jaccard similarity of at least ``similarity``.
    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``n_words`` words has one
    shingle; a blank or null text has none and matches nothing. The output has one row per input row, and rows with
    duplicate ids are matched on their own texts. ``component_id`` is null only if all ids in the component are null.
    """
    grouped = _Join.of(docs, n_words, similarity).grouped_rows()
    return grouped.selectExpr(
        "identity.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` component, preserving all columns.

    Ties on the id are broken by hash, and exact duplicate rows are kept only once.
    """
    grouped = _Join.of(docs, n_words, similarity).grouped_rows()
    canonical_keys = materialize_with_shuffle_cleanup(
        grouped.filter("identity = first").select("identity").distinct()
    )
    rows = docs.select(_document_identity(), F.struct("*").alias("row"))
    rows = dedupe_by_key(
        rows, ["identity"], [F.xxhash64(F.col("row").dropFields("text").cast("string"))]
    )
    return rows.join(canonical_keys, "identity", "left_semi").select("row.*")


def find_similar_text_pairs(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for all matching pairs of distinct texts.

    Each text is identified by its smallest document id. The output is quadratic in the size of a near-duplicate group,
    so prefer ``group_near_duplicates`` when groups are large.
    """
    join = _Join.of(docs, n_words, similarity)
    id_lookup = join.sets.select("set_id", "first")
    edges = lookup_join(
        materialize_with_shuffle_cleanup(join.links(spanning=False)),
        id_lookup,
        "set_id",
    )
    edges = lookup_join(
        materialize_with_shuffle_cleanup(edges),
        id_lookup.toDF("other_id", "other_first"),
        "other_id",
    )
    sorted_ids = F.sort_array(F.array("first", "other_first"))["doc_id"]
    return edges.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )


def _document_identity() -> Column:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return nulls_last_key(doc_id, text_key("text").alias("text_key")).alias("identity")


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


@dataclass(frozen=True)
class _Join:
    """Materialized tables for a similarity join: documents, distinct texts, and sets that may have a match."""

    rows: DataFrame
    sets: DataFrame
    members: DataFrame
    percent: int

    @classmethod
    def of(cls, docs: DataFrame, n_words: int, similarity: float) -> "_Join":
        percent = as_percent(similarity)
        rows = docs.select(
            _document_identity(),
            (F.octet_length(null_to_empty("text")) + ROW_OVERHEAD_BYTES).alias(
                "n_bytes"
            ),
        )
        rows = materialize_with_shuffle_cleanup(rows).withColumn(
            "text_key", F.col("identity.text_key")
        )
        ranked = materialize_with_shuffle_cleanup(
            ranked_shingle_sets(
                docs, rows.agg(F.sum("n_bytes")).first()[0] or 0, n_words, percent
            )
        )
        min_identities = rows.groupBy("text_key").agg(F.min("identity").alias("first"))
        sets = materialize_with_shuffle_cleanup(
            ranked.select("text_key", "set_id", "size").join(min_identities, "text_key")
        )
        members = assign_base_sets(
            ranked.filter("shared IS NOT NULL").drop("text_key"), percent
        )
        release_materialized(ranked)
        return cls(
            rows,
            sets,
            members.withColumn("unit", F.expr("2 * base_id + int(is_core)")),
            percent,
        )

    def grouped_rows(self) -> DataFrame:
        """Return each row's ``identity``, ``size`` and ``first`` (the smallest identity in its component)."""
        edges = get_core_edges(self.members).union(
            self.links(spanning=True).drop("jaccard")
        )
        grouped = lookup_join(
            self.rows,
            materialize_with_shuffle_cleanup(
                propagate_component_minimum(self.sets, edges)
            ),
            "text_key",
        )
        return grouped.selectExpr(
            "identity", "size", "if(size > 0, first, identity) AS first"
        )

    def links(self, spanning: bool) -> DataFrame:
        """Return all similarity edges or, if ``spanning``, a subset that preserves connectivity given the core edges."""
        member_weight = 1 + (F.size("added") + F.size("removed")) / CHANGES_PER_MEMBER
        n_chunks = F.ceil(
            F.sum(member_weight) / MAX_SETS_PER_PARTITION.of(self.members)
        ).alias("n_chunks")
        units = materialize_with_shuffle_cleanup(
            self.members.groupBy("unit", "is_core").agg(n_chunks)
        )
        self_pairs = (units.filter("NOT is_core") if spanning else units).selectExpr(
            "unit", "unit AS other_unit"
        )
        units = units.drop("is_core")
        chunks = self._chunks(units)
        pairs = (
            materialize_with_shuffle_cleanup(self._candidate_units().union(self_pairs))
            .join(units, "unit")
            .withColumn("chunk", _explode_range("n_chunks"))
            .join(units.toDF("other_unit", "n_other_chunks"), "other_unit")
            .withColumn("other_chunk", _explode_range("n_other_chunks"))
            .filter("unit != other_unit OR chunk <= other_chunk")
            .join(chunks.toDF("unit", "chunk", "left"), ["unit", "chunk"])
            .join(
                chunks.toDF("other_unit", "other_chunk", "right"),
                ["other_unit", "other_chunk"],
            )
        )
        return _verify_candidate_pairs(
            pairs.select("left", "right"), self.percent, spanning
        )

    def _chunks(self, units: DataFrame) -> DataFrame:
        """Split each ``unit`` into bounded chunks: a ``chunk`` index and a struct of ``base`` and ``members``."""
        members = lookup_join(self.members, units, "unit").withColumn(
            "chunk", F.pmod(F.xxhash64("set_id"), "n_chunks")
        )
        member_list = F.collect_list(
            F.struct("set_id", "size", "added", "removed")
        ).alias("members")
        chunks = members.groupBy("unit", "chunk", "base_id").agg(member_list)
        chunks = chunks.join(
            self.members.selectExpr("set_id AS base_id", "shared AS base"), "base_id"
        )
        return materialize_with_shuffle_cleanup(
            chunks.select(
                "unit", "chunk", F.struct("base", "members").alias("variants")
            )
        )

    def _candidate_units(self) -> DataFrame:
        """Generate candidate pairs of distinct units from the inverted index, partitioning long posting lists."""
        percent = self.percent
        postings = prefix_postings(
            self.members.select("unit", "size", "shared"), percent
        )
        entries = materialize_with_shuffle_cleanup(
            postings.groupBy("token", "size", "unit").agg(
                F.min("position").alias("position")
            )
        )
        n_parts = F.ceil(F.count("*") / MAX_SETS_PER_PARTITION.of(entries)).alias(
            "n_parts"
        )
        multi_unit_tokens = (
            entries.groupBy("token")
            .agg(n_parts, (F.min("unit") < F.max("unit")).alias("mixed"))
            .filter("mixed")
        )
        entries = lookup_join(
            entries, materialize_with_shuffle_cleanup(multi_unit_tokens), "token"
        ).withColumn("other_part", _explode_range("n_parts"))
        partition_pair = F.sort_array(
            F.array(F.pmod(F.xxhash64("unit", "size"), "n_parts"), "other_part")
        ).alias("parts")
        sorted_entries = F.sort_array(
            F.collect_list(F.array("size", "position", "unit"))
        ).alias("entries")

        def scan_posting_lists(batches: Batches) -> Batches:
            pairs = set()
            for batch in in_steps(batches, 256):
                for posting_list in batch["entries"].to_pylist():
                    pairs.update(scan_posting_list(posting_list, percent))
                    if len(pairs) > PAIRS_PER_BATCH:
                        yield _pairs_to_record_batch(pairs)
                        pairs = set()
            yield _pairs_to_record_batch(pairs)

        posting_lists = (
            entries.groupBy("token", partition_pair)
            .agg(sorted_entries)
            .select("entries")
        )
        return posting_lists.mapInArrow(
            scan_posting_lists, "unit long, other_unit long"
        ).distinct()


def _pairs_to_record_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(list(pairs), np.int64).reshape(-1, 2).T), ["unit", "other_unit"]
    )


def _verify_candidate_pairs(
    chunk_pairs: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Return the edges between members of each ``left`` and ``right`` chunk that meet the Jaccard threshold."""

    def find_edges(
        left: Variants, right: Variants
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        overlaps = left.overlaps(right)
        adjacency = meets_jaccard_threshold(
            overlaps, left.sizes[:, None], right.sizes, percent
        )
        if left.set_ids[0] == right.set_ids[0]:
            adjacency = np.triu(adjacency, 1)
        rows, columns = (
            find_spanning_forest(adjacency) if spanning else np.nonzero(adjacency)
        )
        n_shared = overlaps[rows, columns]
        return (
            left.set_ids[rows],
            right.set_ids[columns],
            n_shared / (left.sizes[rows] + right.sizes[columns] - n_shared),
        )

    def verify_batches(batches: Batches) -> Batches:
        for batch in in_steps(batches, 32):
            edges = map(
                find_edges,
                map(Variants.of, batch["left"]),
                map(Variants.of, batch["right"]),
            )
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*edges)],
                ["set_id", "other_id", "jaccard"],
            )

    return chunk_pairs.mapInArrow(
        verify_batches, "set_id long, other_id long, jaccard double"
    )
