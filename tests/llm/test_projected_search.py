"""Tests that projected nearest-neighbour search has at least 90% recall against brute force, with exact scores."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support.tables import assert_rows
from tillroll.llm.kd_tree import KdTree
from tillroll.llm.projected_search import SearchSettings, nearest_by_inner_product
from tillroll.llm.queries import nearest_embeddings


def validate_and_compute_recall(result, vectors, query_ids, k):
    """Assert that each query has k sorted, exactly scored results, and return recall@k. IDs index ``vectors``."""
    vectors = np.float32(vectors).astype(float)
    rows_by_query = {query_id: [] for query_id in query_ids}
    n_hits = 0
    for row in result.orderBy("rank").collect():
        rows_by_query[row.query_id].append(row)
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        scores[query_id] = -np.inf
        n_hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return n_hits / (k * len(rows_by_query))


def test_recall_on_sample_data(spark, sample_dir):
    vectors = (
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result = nearest_embeddings(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(result, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.5])
def test_recall_on_skewed_data_across_many_cells(spark, spread_of_lengths):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, (3000, 24)
    )
    vectors[::6] = vectors[0]
    vectors[3::6] = vectors[3] + rng.normal(0, 0.01, (500, 24))
    vectors *= rng.lognormal(0, spread_of_lengths, (3000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    embeddings = table(spark, "embeddings", enumerate(vectors.tolist()))
    settings = SearchSettings(cell_rows=100, sample_rows=64)
    result = nearest_by_inner_product(
        embeddings.filter("vec_id % 5 = 0"), embeddings, 10, settings
    )
    assert validate_and_compute_recall(result, vectors, range(0, 3000, 5), 10) >= 0.9


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [5.0, 5.0]),
        (2, [2.0]),
        (3, [2.0, 1.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [9.0, None]),
        (8, [math.nan, 1.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, "embeddings", [*valid_rows, *invalid_rows, (9, [-math.inf, 1.0])])
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 4.0),
        (3, 2, 1, 2.0),
    ]
    assert_rows(nearest_by_inner_product(embeddings, embeddings, 20), expected)


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty = table(spark, "embeddings", [])
    single = table(spark, "embeddings", [(1, [1.0])])
    assert [
        nearest_by_inner_product(*inputs, 3).count()
        for inputs in [(empty, single), (single, empty), (single, single)]
    ] == [0] * 3


def test_leaf_bounding_box_distance_is_lower_bound_on_point_distance():
    points, queries = np.split(np.random.default_rng(8).normal(size=(550, 3)), [500])
    tree = KdTree.build(points, 20)
    squared_distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    assert all(
        len(leaf) <= 20 and (tree.leaf_of(points[leaf]) == i).all()
        for i, leaf in enumerate(tree.leaves)
    )
    assert (tree.gaps(queries)[:, tree.leaf_of(points)] <= squared_distances).all()
    assert ((tree.gaps(queries) == 0).sum(axis=1) == 1).all()


def test_stopping_criterion_uses_chi_square_quantile():
    assert SearchSettings(16, 0.95).chi_square_quantile == pytest.approx(
        26.296, rel=0.002
    )
    assert SearchSettings(6, 0.99).chi_square_quantile == pytest.approx(
        16.812, rel=0.002
    )
