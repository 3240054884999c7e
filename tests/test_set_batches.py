"""Tests that sets are hashed in bounded batches, so memory usage does not grow with partition size."""

import pyarrow as pa

from tillroll.operators import similar_sets


def test_sets_are_hashed_in_bounded_batches(spark):
    sets_df = spark.range(0, 5000, 1, 1).selectExpr("id", "array(id)")
    rows = similar_sets._map_lists(
        sets_df, lambda batch: pa.array([[len(batch)]] * len(batch))
    ).collect()
    assert [row.id for row in rows] == list(range(5000))
    assert max(row["values"][0] for row in rows) <= 512
