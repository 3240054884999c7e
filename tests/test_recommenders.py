"""Tests for fitted recommenders, using NumPy scores from their saved factors and holdout metrics."""

import shutil
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from tests.support.tables import (
    append_rows,
    assert_matches_sql,
    run_sql,
    run_sql_to_pandas,
)
from tillroll.plans.recommend.reorders import predict_reorders
from tillroll.plans.recommend.sql import PURCHASES_SQL, REORDER_LABELS_SQL
from tillroll.sources.storage import MissingInputError


@pytest.fixture(scope="module")
def bought(sample_dir):
    return run_sql_to_pandas(sample_dir, PURCHASES_SQL)


def lookup_scores(scores, users, items):
    return scores.to_numpy()[
        scores.index.get_indexer(users), scores.columns.get_indexer(items)
    ]


def reference_metrics(recommended, relevant):
    hit_ranks = [rank for rank, item in enumerate(recommended, 1) if item in relevant]
    precision_sum = sum(j / rank for j, rank in enumerate(hit_ranks, 1))
    max_hits = min(len(relevant), 12)
    dcg, ideal_dcg = (
        sum(1 / np.log2(rank + 1) for rank in ranks)
        for ranks in (hit_ranks, range(1, max_hits + 1))
    )
    return precision_sum / len(relevant), precision_sum / max_hits, dcg / ideal_dcg


def get_returning_customer_ground_truth(purchases):
    ground_truth = (
        purchases[purchases.held_out].groupby("customer_id").article_id.agg(set)
    )
    return ground_truth[
        ground_truth.index.isin(purchases[~purchases.held_out].customer_id)
    ]


def compute_bestseller_map_at_k(purchases):
    bestsellers = dict(
        Counter(sorted(purchases[~purchases.held_out].article_id)).most_common(12)
    )
    return np.mean(
        [
            reference_metrics(bestsellers, relevant)[1]
            for relevant in get_returning_customer_ground_truth(purchases)
        ]
    )


def assert_top_k_recommendations(recs, scores, k):
    """Assert that ``recs``, with columns user, rank, item and score, holds every user's top ``k`` items."""
    user_col, rank_col, item_col, score_col = recs.columns
    recs = recs.sort_values([user_col, rank_col])
    scores = scores.sort_index()
    assert recs[rank_col].tolist() == list(range(1, k + 1)) * len(scores)
    assert not recs.duplicated([user_col, item_col]).any()
    np.testing.assert_allclose(
        recs[score_col],
        lookup_scores(scores, recs[user_col], recs[item_col]),
        atol=1e-5,
    )
    np.testing.assert_allclose(
        recs[score_col], -np.sort(-scores.to_numpy())[:, :k].ravel(), atol=1e-5
    )


def test_reorder_probabilities_have_high_auc_and_are_calibrated(spark, sample_dir):
    predictions_df = predict_reorders(spark, sample_dir)
    assert_matches_sql(
        predictions_df.drop("probability"), sample_dir, REORDER_LABELS_SQL
    )
    labelled = predictions_df.dropna().toPandas()
    n_positive = labelled.label.sum()
    n_negative = (1 - labelled.label).sum()
    auc = (
        labelled.probability.rank()[labelled.label == 1].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert auc >= 0.7
    assert labelled.probability.mean() == pytest.approx(labelled.label.mean(), abs=0.05)


def test_users_next_order_does_not_leak_into_own_predictions(
    spark, awkward_dir, tmp_path
):
    before = (
        predict_reorders(spark, awkward_dir)
        .toPandas()
        .set_index(["user_id", "product_id"])
        .sort_index()
    )
    user, _ = before.label.idxmax()
    unchanged_tables = ("grocery_orders", "order_products_prior")
    tables = {
        name: run_sql(awkward_dir, f"FROM {name}").fetchall()
        for name in unchanged_tables
    }
    other_users_sql = f"FROM order_products_train ANTI JOIN (FROM grocery_orders WHERE user_id = {user}) USING (order_id)"
    input_dir = append_rows(
        tmp_path,
        **tables,
        order_products_train=run_sql(awkward_dir, other_users_sql).fetchall(),
    )

    after = (
        predict_reorders(spark, input_dir)
        .toPandas()
        .set_index(["user_id", "product_id"])
        .sort_index()
    )
    assert before.probability.between(0, 1).all() and after.loc[user].label.sum() == 0
    np.testing.assert_allclose(
        after.loc[user].probability, before.loc[user].probability, atol=1e-6
    )
