"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support.tables import append_rows, run_sql
from tillroll.plans.customers.shoppers import similar_shoppers
from tillroll.plans.customers.sql import ALL_SIMILAR_SHOPPERS_SQL
from tillroll.plans.mining.affinities import approx_frequent_pairs
from tillroll.plans.mining.sql import EXACT_PAIR_COUNTS_SQL
from tillroll.plans.reports.fashion_trends import (
    approx_distinct_buyers,
    approx_price_quantiles,
)
from tillroll.plans.reports.sql import EXACT_DISTINCT_BUYERS_SQL, MONTHLY_PRICES_SQL


def index_by_key(rows):
    """Index rows by their first two columns, which must form a unique key."""
    rows_by_key = {(first, second): rest for first, second, *rest in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def test_distinct_buyers_are_within_tolerance(spark, shop_dir):
    actual = index_by_key(approx_distinct_buyers(spark, shop_dir).collect())
    exact = index_by_key(run_sql(shop_dir, EXACT_DISTINCT_BUYERS_SQL).fetchall())
    assert actual.keys() == exact.keys()
    for key, (units, *buyer_counts) in exact.items():
        assert actual[key][0] == units and actual[key][1:] == pytest.approx(
            buyer_counts, rel=0.05, abs=2
        )


def test_price_quantiles_are_within_rank_error(spark, shop_dir):
    actual = index_by_key(approx_price_quantiles(spark, shop_dir).collect())
    exact = index_by_key(run_sql(shop_dir, MONTHLY_PRICES_SQL).fetchall())
    assert actual.keys() == exact.keys()
    for key, (prices,) in exact.items():
        n, *estimates = actual[key]
        assert n == len(prices) and set(estimates) <= set(prices)
        for quantile, price in zip((0.1, 0.5, 0.9), estimates):
            assert bisect_left(prices, price) <= math.ceil((quantile + 0.01) * n)
            assert bisect_right(prices, price) >= math.floor((quantile - 0.01) * n)


def test_frequent_pairs_are_exact(spark, shop_dir):
    exact = index_by_key(run_sql(shop_dir, EXACT_PAIR_COUNTS_SQL).fetchall())
    expected = {
        pair: [n, total]
        for pair, (n, total) in exact.items()
        if n >= max(10, 0.003 * total)
    }
    assert index_by_key(approx_frequent_pairs(spark, shop_dir).collect()) == expected


def test_frequent_pairs_count_every_basket(spark, tmp_path):
    order_lines = [
        (order_id, product_id)
        for order_id in range(40_000)
        for product_id in (0, 1 + (order_id % 4 == 0))
    ]
    input_dir = append_rows(
        tmp_path,
        order_products_prior=order_lines,
        order_products_train=[(-1, 5), (-1, 5), (None, 1)],
    )
    actual = index_by_key(approx_frequent_pairs(spark, input_dir).collect())
    assert actual == {(0, 1): [30_000, 40_000], (0, 2): [10_000, 40_000]}


def test_similar_shoppers_have_exact_metrics_and_high_recall(spark, shop_dir):
    actual = index_by_key(similar_shoppers(spark, shop_dir).collect())
    exact = index_by_key(run_sql(shop_dir, ALL_SIMILAR_SHOPPERS_SQL).fetchall())
    assert all(exact[pair] == metrics for pair, metrics in actual.items())
    assert len(actual) >= math.floor(0.9 * len(exact))
