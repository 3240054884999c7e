"""Approximate maximum inner product search using stable projections (SRS: Sun, Wang, Qin, Zhang and Lin, 2014).

An extra coordinate gives all vectors the same norm, reducing the problem to nearest neighbour search. A Gaussian
projection to m dimensions multiplies a squared distance by a chi-square variable with m degrees of freedom. Each query
therefore retrieves its projected neighbours from a kd-tree, nearest leaf first, rescores them on the original vectors,
and terminates early once any vector better than its k-th best would have been found with high probability.

The top levels of the tree partition the projected space into cells, each of which is indexed further within a task. A
query first searches its home cell (the one containing it), then only the cells that the stopping test does not prune.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vectors import norm
from tillroll.llm.corpus import materialize_with_shuffle_cleanup
from tillroll.llm.kd_tree import KdTree
from tillroll.operators.arrays import Batches, in_steps, sum_arrays, to_matrix
from tillroll.operators.ordering import dedupe_by_key, top_k
from tillroll.sources.storage import create_small_df
from tillroll.workspace import repartition_by_keys

# Parallel arrays of queries, candidates and scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

EMPTY_PAIRS = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
LEAF_ROWS = 64
ROUTING_BATCH_SIZE = 64
SEARCH_BATCH_SIZE = 1024
# Prevents the stopping test from pruning a duplicate of the k-th best vector due to rounding error.
DISTANCE_TOLERANCE = 1e-9
# Upper bound on the rounding error of an inner product, relative to the norms of its vectors.
SCORE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the approximate search.

    ``confidence`` is the probability of finding a vector as close as the k-th best; it is higher for closer vectors.
    The top-level tree is fitted on at most ``sample_rows`` vectors. All vectors are indexed, in partitions of about
    ``cell_rows`` rows, and each task searches one partition with about the same number of queries.
    """

    n_projections: int = 16
    confidence: float = 0.95
    cell_rows: int = 4096
    sample_rows: int = 32_768
    seed: int = 0

    @property
    def chi_square_quantile(self) -> float:
        """The chi-square quantile at ``confidence``, using the Wilson-Hilferty approximation."""
        variance = 2 / (9 * self.n_projections)
        return (
            self.n_projections
            * (
                1
                - variance
                + NormalDist().inv_cdf(self.confidence) * math.sqrt(variance)
            )
            ** 3
        )


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A candidate with the query's id is excluded, and ties go to
    the smaller id. Rows are dropped if their id is null, or their vector is null, all zeros, or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the smallest vector, and shorter vectors are zero-padded.
    """
    queries = materialize_with_shuffle_cleanup(_clean_vectors(queries))
    # Among identical vectors, only the k + 1 with the smallest ids can appear in a result.
    candidates = materialize_with_shuffle_cleanup(
        top_k(_clean_vectors(candidates), k + 1, ["vec_id"], per=["embedding"]).drop(
            "rank"
        )
    )
    n_rows, max_norm, dim = candidates.agg(
        F.count("*"), F.max(norm("embedding")), F.max(F.size("embedding"))
    ).first()
    n_queries, query_dim = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_rows or not n_queries:
        return create_small_df(queries.sparkSession, [], NEIGHBOURS_SCHEMA)

    dim = max(dim, query_dim)
    padded = F.concat(
        "embedding", F.array_repeat(F.lit(0).cast("float"), dim - F.size("embedding"))
    )
    queries = queries.withColumn("embedding", padded)
    candidates = candidates.withColumn("embedding", padded)
    matrix = np.random.default_rng(settings.seed).standard_normal(
        (dim + 1, settings.n_projections)
    )
    index = _Index.fit(
        candidates,
        n_rows,
        _Projection(matrix, max_norm, settings.chi_square_quantile),
        settings,
    )

    home_results = materialize_with_shuffle_cleanup(
        index.search(
            queries.withColumn("to_beat", F.lit(-math.inf)), candidates, k, at_home=True
        )
    )
    thresholds = (
        home_results.groupBy("query_id")
        .agg(F.when(F.count("*") == k, F.min("score")))
        .toDF("vec_id", "to_beat")
    )
    queries_with_thresholds = queries.join(thresholds, "vec_id", "left").withColumn(
        "to_beat", F.coalesce("to_beat", F.lit(-math.inf))
    )
    results = home_results.union(
        index.search(
            materialize_with_shuffle_cleanup(queries_with_thresholds),
            candidates,
            k,
            at_home=False,
        )
    )
    return top_k(results, k, [F.desc("score"), "vec_id"], per=["query_id"]).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_vectors = vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )
    return dedupe_by_key(valid_vectors, ["vec_id"], ["embedding"])


@dataclass(frozen=True)
class _Projection:
    """Maps candidates and queries onto the unit sphere, then projects them into a low-dimensional space."""

    matrix: np.ndarray
    longest: float
    quantile: float

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )
            @ self.matrix
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the stopping test's squared projected radius, beyond which scores above ``thresholds`` are unlikely."""
        squared_distance = 2 - 2 * thresholds / (
            np.linalg.norm(queries, axis=1) * self.longest
        )
        return self.quantile * (squared_distance + DISTANCE_TOLERANCE)


@dataclass(frozen=True)
class _Index:
    """The top-level kd-tree and the number of hash partitions for the candidates in each cell."""

    projection: _Projection
    cells: KdTree
    n_parts: np.ndarray
    cell_rows: int

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        n_rows: int,
        projection: _Projection,
        settings: SearchSettings,
    ) -> "_Index":
        def project_rows(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
            return projection.of_candidates(to_matrix(rows["embedding"]))

        sample = project_rows(
            candidates.orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(settings.sample_rows)
            .toArrow()
        )
        cells = KdTree.build(sample, max(settings.cell_rows * len(sample) / n_rows, 4))
        shape = (len(cells.leaves),)
        cell_sizes = sum_arrays(
            candidates,
            lambda rows: np.bincount(cells.leaf_of(project_rows(rows)), None, *shape),
            shape,
        )
        return cls(
            projection,
            cells,
            _count_partitions(cell_sizes, settings.cell_rows),
            settings.cell_rows,
        )

    def search(
        self, queries: DataFrame, candidates: DataFrame, k: int, at_home: bool
    ) -> DataFrame:
        """Search one partition of each query's home cell if ``at_home``, otherwise all other unpruned partitions."""

        def find_cells_to_probe(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            vectors = to_matrix(batch["embedding"])
            points = self.projection.of_queries(vectors)
            home_cells = self.cells.leaf_of(points)
            if at_home:
                return np.arange(len(home_cells)), home_cells, home_cells
            squared_radii = self.projection.reach(vectors, batch["to_beat"].to_numpy())
            rows, cells = np.nonzero(self.cells.gaps(points) <= squared_radii[:, None])
            return rows, cells, home_cells[rows]

        n_cells = len(self.n_parts)
        queries_per_cell = sum_arrays(
            queries,
            lambda batch: np.bincount(find_cells_to_probe(batch)[1], minlength=n_cells),
            (n_cells,),
        )
        n_groups = _count_partitions(queries_per_cell, self.cell_rows)

        def add_routing_columns(
            batch: pa.RecordBatch, cells: np.ndarray, home_cells: np.ndarray
        ) -> pa.RecordBatch:
            routing_cols = {
                "cell": cells,
                "home": home_cells,
                "n_parts": self.n_parts[cells],
                "n_groups": n_groups[cells],
            }
            return pa.record_batch(
                {**dict(zip(batch.schema.names, batch.columns)), **routing_cols}
            )

        def route_queries(batches: Batches) -> Batches:
            for batch in in_steps(batches, ROUTING_BATCH_SIZE):
                rows, cells, home_cells = find_cells_to_probe(batch)
                yield add_routing_columns(batch.take(rows), cells, home_cells)

        def route_candidates(batches: Batches) -> Batches:
            for batch in in_steps(batches, self.cell_rows):
                cells = self.cells.leaf_of(
                    self.projection.of_candidates(to_matrix(batch["embedding"]))
                )
                yield add_routing_columns(batch, cells, cells)

        def search_cogroup(
            query_table: pa.Table, candidate_table: pa.Table
        ) -> pa.Table:
            return _search_partition(query_table, candidate_table, self.projection, k)

        routing_schema = "cell long, home long, n_parts long, n_groups long"
        is_home_partition = F.expr("cell = home AND part = pmod(hash(vec_id), n_parts)")
        routed_queries = queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, {routing_schema}"
        ).selectExpr(
            "*",
            "pmod(xxhash64(vec_id), n_groups) AS group",
            "explode(sequence(0L, n_parts - 1)) AS part",
        )
        routed_candidates = candidates.mapInArrow(
            route_candidates, f"{candidates.schema.toDDL()}, {routing_schema}"
        ).selectExpr(
            "*",
            "pmod(xxhash64(vec_id), n_parts) AS part",
            "explode(sequence(0L, n_groups - 1)) AS group",
        )
        group_keys = ["cell", "part", "group"]
        routed_queries = routed_queries.filter(is_home_partition == at_home)
        cogrouped = (
            repartition_by_keys(routed_queries, *group_keys)
            .groupBy(group_keys)
            .cogroup(
                repartition_by_keys(routed_candidates, *group_keys).groupBy(group_keys)
            )
        )
        return cogrouped.applyInArrow(
            search_cogroup, "query_id long, vec_id long, score double"
        )


def _count_partitions(n_rows: np.ndarray, rows_per_partition: int) -> np.ndarray:
    return np.maximum(np.round(n_rows / rows_per_partition), 1).astype(np.int64)


def _search_partition(
    query_table: pa.Table, candidate_table: pa.Table, projection: _Projection, k: int
) -> pa.Table:
    """Return up to ``k`` candidates per query that score at or above the query's ``to_beat`` threshold."""
    results = [EMPTY_PAIRS]
    if query_table.num_rows and candidate_table.num_rows:
        index = _PartitionIndex(candidate_table.sort_by("vec_id"), projection)
        results += [
            index.search(batch, k)
            for batch in in_steps(query_table.to_batches(), SEARCH_BATCH_SIZE)
        ]
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


class _PartitionIndex:
    """One task's candidates, sorted by id and indexed by a kd-tree over their projections."""

    def __init__(self, rows: pa.Table, projection: _Projection) -> None:
        self.projection = projection
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = to_matrix(rows["embedding"])
        self.points = projection.of_candidates(self.vectors)
        self.tree = KdTree.build(self.points, LEAF_ROWS)

    def search(self, query_batch: pa.RecordBatch, k: int) -> ScoredPairs:
        """Probe leaves nearest first, doubling the number visited at each step, until the stopping test is met."""
        query_ids = query_batch["vec_id"].to_numpy()
        queries = to_matrix(query_batch["embedding"])
        points = self.projection.of_queries(queries)
        thresholds = query_batch["to_beat"].to_numpy().copy()
        squared_norms = (points**2).sum(axis=1)
        tolerance = (
            SCORE_TOLERANCE * self.projection.longest * np.linalg.norm(queries, axis=1)
        )

        def score_candidates(
            query_idx: np.ndarray, candidate_idx: np.ndarray, squared_radii: np.ndarray
        ) -> ScoredPairs:
            """Return the query-candidate pairs that are within the search radius and meet the score threshold."""
            projected = self.points[candidate_idx]
            within_radius = (projected**2).sum(axis=1) - 2 * points[
                query_idx
            ] @ projected.T <= (squared_radii - squared_norms)[query_idx, None]
            passes_prefilter = within_radius & (
                queries[query_idx] @ self.vectors[candidate_idx].T
                >= (thresholds - tolerance)[query_idx, None]
            )
            query_offsets, candidate_offsets = np.divmod(
                np.flatnonzero(passes_prefilter), len(candidate_idx)
            )
            query_idx = query_idx[query_offsets]
            candidate_idx = candidate_idx[candidate_offsets]
            # Matrix product rounding depends on position, so rescore pairwise to give identical vectors equal scores.
            scores = np.einsum(
                "pd,pd->p", queries[query_idx], self.vectors[candidate_idx]
            )
            is_match = (scores >= thresholds[query_idx]) & (
                self.ids[candidate_idx] != query_ids[query_idx]
            )
            return query_idx[is_match], candidate_idx[is_match], scores[is_match]

        squared_distances = self.tree.gaps(points)
        probe_steps = np.ceil(
            np.log2(
                1
                + np.argsort(
                    np.argsort(squared_distances, axis=1, kind="stable"), axis=1
                )
            )
        )
        top_pairs = EMPTY_PAIRS
        for step in range(int(probe_steps.max()) + 1):
            squared_radii = self.projection.reach(queries, thresholds)
            probe_mask = (
                (probe_steps == step) & (squared_distances <= squared_radii[:, None])
            ).T
            leaves = np.flatnonzero(probe_mask.any(axis=1))
            if not len(leaves):
                break
            leaf_results = (
                score_candidates(
                    np.flatnonzero(probe_mask[leaf]),
                    self.tree.leaves[leaf],
                    squared_radii,
                )
                for leaf in leaves
            )
            top_pairs, ranks = _top_k_pairs([top_pairs, *leaf_results], k)
            query_idx, _, scores = top_pairs
            thresholds[query_idx[ranks == k]] = scores[ranks == k]
        query_idx, candidate_idx, scores = top_pairs
        return query_ids[query_idx], self.ids[candidate_idx], scores


def _top_k_pairs(results: list[ScoredPairs], k: int) -> tuple[ScoredPairs, np.ndarray]:
    """Return the top ``k`` pairs per query and their 1-based ranks, breaking ties by lowest candidate index."""
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*results))
    order = np.lexsort((candidate_idx, -scores, query_idx))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    top_idx = order[ranks <= k]
    return (query_idx[top_idx], candidate_idx[top_idx], scores[top_idx]), ranks[
        ranks <= k
    ]
