"""Tests that ratings are shuffled into tiles as arrays rather than individual rows."""

import pytest

from tests.support.traffic import traffic
from tillroll.operators import factorization
from tillroll.operators.factorization import ITEM, USER, tiled


@pytest.mark.parametrize("pairs_per_tile", [factorization.PAIRS_PER_TILE, 10_000])
def test_ratings_are_shuffled_as_arrays_and_duplicates_are_summed(
    spark, monkeypatch, pairs_per_tile
):
    monkeypatch.setattr(factorization, "PAIRS_PER_TILE", pairs_per_tile)
    n_pairs = 50_000
    id_exprs = (f"int(id % 500) AS {USER}", f"int(id / 500) % 100 AS {ITEM}")
    ratings_df = spark.range(3 * n_pairs, numPartitions=2).selectExpr(
        *id_exprs, "0.5 AS rating"
    )
    with traffic(spark) as io_metrics, tiled(ratings_df) as tiled_ratings:
        tiles = tiled_ratings.users.tiles.selectExpr(
            "size(places) AS n_pairs", "n", "rating"
        ).collect()
    assert sum(tile.n_pairs for tile in tiles) == n_pairs
    assert all(tile.n == [3] and tile.rating == [1.5] for tile in tiles)
    assert (
        io_metrics["shuffled_rows"] + io_metrics["written_rows"]
        <= 25 * len(tiles) + 500
    )
