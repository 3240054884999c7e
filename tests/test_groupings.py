"""Tests for segmentation and community detection, using quality metrics since many clusterings are valid."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.support.tables import append_rows, run_sql_to_pandas
from tillroll.plans.customers.segments import (
    RFM_COLUMNS,
    choose_segment_count,
    customer_segments,
    place_in_saved_segments,
    shopper_segments,
)
from tillroll.plans.customers.sql import CUSTOMER_RFM_SQL, DEPARTMENT_LINES_SQL
from tillroll.plans.mining.product_graph import product_communities
from tillroll.plans.mining.sql import STRONG_EDGES_SQL


@pytest.fixture(scope="module")
def figures(sample_dir):
    return (
        run_sql_to_pandas(sample_dir, CUSTOMER_RFM_SQL)
        .set_index("customer_id")
        .sort_index()[list(RFM_COLUMNS)]
    )


def squared_distances(points, other_points):
    return ((np.asarray(points)[:, None] - np.asarray(other_points)) ** 2).sum(axis=2)


def assert_compact_clusters(points, labels, k, unexplained):
    assert sorted(set(labels)) == list(range(k))
    distances = squared_distances(points, points.groupby(labels).mean())
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    within_cluster_sse = distances[np.arange(len(points)), labels].sum()
    assert (
        within_cluster_sse
        <= unexplained * squared_distances(points, [points.mean()]).sum()
    )


def reference_silhouette(distances, labels):
    totals = distances @ pd.get_dummies(labels).to_numpy(float)
    sizes = np.bincount(labels)
    own_cluster_idx = np.arange(len(labels)), labels
    intra_dist = totals[own_cluster_idx] / np.maximum(sizes[labels] - 1, 1)
    means = totals / sizes
    means[own_cluster_idx] = np.inf
    inter_dist = means.min(axis=1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def test_customer_segments_are_compact_and_match_saved_model(
    spark, sample_dir, figures, tmp_path
):
    result = (
        customer_segments(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(result[list(RFM_COLUMNS)], figures, check_dtype=False)
    assert_compact_clusters(
        (figures - figures.mean()) / figures.std(), result.segment, k=4, unexplained=0.5
    )

    model = json.loads((tmp_path / "customer_segment_model.json").read_text())
    scaled = (figures - model["scaling"]["means"]) / model["scaling"]["deviations"]
    assert (
        squared_distances(scaled, model["centres"]).argmin(axis=1) == result.segment
    ).all()


def test_new_customer_is_assigned_to_nearest_saved_segment(spark, tmp_path):
    input_dir = append_rows(
        tmp_path,
        fashion_transactions=[
            ("2024-01-01", "small", 1, 5.0),
            ("2024-01-01", "big", 1, 900.0),
        ],
    )
    before = dict(
        customer_segments(spark, input_dir, f"{tmp_path}/out", k=2)
        .select("customer_id", "segment")
        .collect()
    )
    append_rows(tmp_path, fashion_transactions=[("2024-01-02", "later", 1, 700.0)])
    after = dict(
        place_in_saved_segments(spark, input_dir, f"{tmp_path}/out")
        .select("customer_id", "segment")
        .collect()
    )
    assert before["small"] != before["big"] and after == before | {
        "later": before["big"]
    }


def test_identical_customers_share_one_segment(spark, tmp_path):
    input_dir = append_rows(
        tmp_path,
        fashion_transactions=[
            ("2024-01-01", name, None, None) for name in ("a", "b", "c", None)
        ],
    )
    assert sorted(customer_segments(spark, input_dir).collect()) == [
        (name, 0, 1, 0.0, 0) for name in "abc"
    ]
    trials = choose_segment_count(spark, input_dir, most=3).collect()
    assert trials == [(k, 3, [[0.0, 0.0, 0.0]], 0.0, 0.0, k == 2) for k in (2, 3)]


def test_segment_count_metrics_match_each_trials_centroids(spark, sample_dir, figures):
    points = ((figures - figures.mean()) / figures.std()).to_numpy()
    pairwise_distances = squared_distances(points, points)
    trials = choose_segment_count(spark, sample_dir).collect()
    assert [trial[:2] for trial in trials] == [(k, len(points)) for k in range(2, 9)]
    assert [trial for trial in trials if trial["best"]] == [
        max(trials, key=lambda trial: trial["silhouette"])
    ]
    for trial in trials:
        distances = squared_distances(points, trial["centres"])
        assert trial["unexplained"] == pytest.approx(
            distances.min(axis=1).sum() / (points**2).sum()
        )
        assert trial["silhouette"] == pytest.approx(
            reference_silhouette(pairwise_distances, distances.argmin(axis=1))
        )


def test_shopper_segments_are_compact_and_match_saved_centroids(
    spark, sample_dir, tmp_path
):
    lines = run_sql_to_pandas(sample_dir, DEPARTMENT_LINES_SQL)
    counts = lines.pivot_table("n_lines", "user_id", "department_id", fill_value=0)
    result = (
        shopper_segments(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert result.n_lines.to_dict() == counts.sum(axis=1).to_dict()
    assert result.top_department_id.to_dict() == counts.idxmax(axis=1).to_dict()
    shares = counts.div(counts.sum(axis=1), axis=0)
    assert_compact_clusters(shares, result.segment, k=5, unexplained=0.75)

    model = json.loads((tmp_path / "shopper_segment_model.json").read_text())
    profiles = shares.reindex(columns=model["departments"], fill_value=0)
    assert (
        squared_distances(profiles, model["centres"]).argmin(axis=1) == result.segment
    ).all()


def test_communities_are_connected_and_have_high_modularity(spark, shop_dir):
    edges = run_sql_to_pandas(shop_dir, STRONG_EDGES_SQL)
    result = (
        product_communities(spark, shop_dir)
        .toPandas()
        .set_index("article_id", drop=False)
    )
    members = result.groupby("community_id").article_id
    assert result.strength.to_dict() == edges.groupby("node").n.sum().to_dict()
    assert (result.community_id == members.transform("min")).all()
    assert (result.community_size == members.transform("size")).all()

    internal_edges = edges[
        edges.node.map(result.community_id) == edges.neighbour.map(result.community_id)
    ]
    visited = set(result.community_id)
    while (
        frontier := set(internal_edges.neighbour[internal_edges.node.isin(visited)])
        - visited
    ):
        visited |= frontier
    assert visited == set(result.index)

    internal_weight = internal_edges.n.sum()
    expected_fraction = (
        (result.groupby("community_id").strength.sum() / edges.n.sum()) ** 2
    ).sum()
    assert internal_weight / edges.n.sum() - expected_fraction >= 0.7
