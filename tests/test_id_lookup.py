"""Tests that long IDs are encoded as integers without shuffling the full strings."""

from pyspark.sql import functions as F

from tests.support.tables import assert_rows, session_settings
from tests.support.traffic import traffic
from tillroll.operators.id_maps import IdMaps, encode_known_ids
from tillroll.sources.storage import create_small_df
from tillroll.workspace import materialize


def test_encoding_shuffles_only_hashes_of_long_ids(spark):
    df = spark.range(20_000).selectExpr("sha2(string(id), 512) AS customer", "id")
    id_maps = IdMaps(
        materialize(df.toDF("customer", "user")),
        materialize(df.selectExpr("id", "id AS item")),
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), traffic(spark) as io_metrics:
        assert (
            id_maps.encode(df, all_known=True).filter("user = item").count() == 20_000
        )
    assert io_metrics["shuffled_bytes"] < 20_000 * 128


def test_encoding_handles_hash_collisions(spark, monkeypatch):
    df = create_small_df(
        spark, [("a",), ("b",), ("b",), ("",), (None,)], "customer string"
    )
    id_map = materialize(
        create_small_df(
            spark, [("", 0), ("a", 1), ("b", 2)], "customer string, number int"
        )
    )
    assert_rows(encode_known_ids(df, id_map), [(0,), (1,), (2,), (2,)])
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert_rows(encode_known_ids(df, id_map), [(0,), (1,), (2,), (2,)])
