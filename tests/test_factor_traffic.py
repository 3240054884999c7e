"""Tests that ALS training shuffles factor vectors in blocks and does not reshuffle the ratings."""

from tests.support.tables import session_settings
from tests.support.traffic import traffic
from tillroll.limits import MAX_FACTOR_VALUES
from tillroll.operators.factorization import ITEM, USER, AlsSettings, fit_factors, tiled


def test_extra_iteration_shuffles_one_row_per_block_pair_and_no_ratings(spark):
    n_pairs = 200_000
    n_blocks = spark.sparkContext.defaultParallelism
    id_exprs = f"int(id % 500) AS {USER}", f"int(id / 500) AS {ITEM}"
    ratings_df = spark.range(n_pairs).selectExpr(*id_exprs, "rand(1) AS rating")
    with session_settings(spark, {MAX_FACTOR_VALUES.setting: "50"}), tiled(
        ratings_df
    ) as tiled_ratings:
        with traffic(spark) as one_iter_metrics:
            fit_factors(tiled_ratings, AlsSettings(n_factors=2, iterations=1))
        with traffic(spark) as two_iter_metrics:
            fit_factors(tiled_ratings, AlsSettings(n_factors=2, iterations=2))
    assert 0 < (two_iter_metrics - one_iter_metrics)["shuffled_rows"] <= 2 * n_blocks**2
    assert (two_iter_metrics - one_iter_metrics)[
        "shuffled_bytes"
    ] < 900 * 8 * n_blocks + 1000 * n_blocks**2
