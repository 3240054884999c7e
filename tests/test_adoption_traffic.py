"""Tests that training a successor model does not shuffle the input ratings row by row."""

from tests.support.tables import session_settings
from tests.support.traffic import traffic
from tillroll.operators.factorization import ITEM, USER, AlsSettings, fit_factors, tiled
from tillroll.operators.ordering import number_rows


def test_ids_are_not_shuffled_once_per_block(spark):
    n_users = 5000
    ratings_df = spark.range(n_users * 20).selectExpr(
        f"int(id / 20) AS {USER}", f"int(id % 20) AS {ITEM}", "1d AS rating"
    )
    with tiled(ratings_df) as tiled_ratings, traffic(spark) as metrics:
        user_factors_df, _ = fit_factors(
            tiled_ratings, AlsSettings(n_factors=1, iterations=1)
        )
        assert user_factors_df.count() == n_users
    assert metrics["shuffled_rows"] < n_users


def test_number_rows_uses_single_shuffle(spark):
    n_ids = 5000
    ids_df = spark.range(n_ids).selectExpr("sha2(string(id), 256) AS id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), traffic(spark) as metrics:
        rows = sorted(number_rows(ids_df, "id", "number", start=7).collect())
    assert [row.number for row in rows] == list(range(7, 7 + n_ids))
    assert metrics["shuffled_rows"] < 1.5 * n_ids
