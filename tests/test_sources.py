"""Tests for reading and writing tables and files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from tests.support.awkward_shop import EDGE_CASE_TEXTS
from tests.support.tables import write_files, assert_rows, session_settings
from tillroll import workspace
from tillroll.sources import csv, files, storage
from tillroll.sources.schemas import BIGINT, STRING, columns
from tillroll.sources.storage import create_small_df
from tillroll.sources.tables import Inputs, read_file_table, read_table
from tillroll.sources.versioned import AppendTable, UpsertTable

KEY_VALUE_SCHEMA = columns(key=BIGINT, value=STRING)


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key bigint, value string")


def test_csv_round_trip_preserves_text_except_empty_strings(spark, tmp_path):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "x" * 20_000, "\ttab", '"', "a\r\nb", "a\rb"])
    )
    stored_df = csv.write_csv(
        make_key_value_df(spark, *rows), f"{tmp_path}/out", multiline=True
    )
    assert_rows(stored_df, [(key, value or None) for key, value in rows])
    assert '"9"" pan"' in "".join(
        part.read_text() for part in (tmp_path / "out").glob("*.csv")
    )


def test_csv_supports_schema_inference_and_custom_escape(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": 'id,name\n0108,"9\\" pan"\n'})
    assert_rows(
        csv.read_csv(spark, input_dir, inferSchema=True, escape="\\"), [(108, '9" pan')]
    )
    assert csv.read_csv(spark, input_dir).first()["id"] == "0108"


def test_unbalanced_quote_does_not_prevent_file_splits_or_corrupt_other_rows(
    spark, tmp_path
):
    lines = [f"2024-01-01,c{i},{i},1.5\n" for i in range(4000)]
    lines[10], lines[20] = '2024-01-01,9" x,10,1.5\n', '2024-01-01,"unclosed,20,1.5\n'
    input_dir = write_files(
        tmp_path,
        {
            "fashion_transactions.csv": "t_dat,customer_id,article_id,price\n"
            + "".join(lines)
        },
    )
    unsplit_rows = read_table(spark, input_dir, "fashion_transactions").collect()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        split_df = read_table(spark, input_dir, "fashion_transactions")
        assert split_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_rows(split_df, unsplit_rows)
    assert [row["article_id"] for row in unsplit_rows] == [
        *range(20),
        None,
        *range(21, 4000),
    ]


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_csv_accepts_mixed_line_endings_and_skips_blank_lines(
    spark, tmp_path, multiline, header_end
):
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": f'key,value{header_end}1,a\n2,"b"\r\n\r\n   \n3,c \r\n4,\r\n  \r\n\n5,"e"'
        },
    )
    expected = [(1, "a"), (2, "b"), (3, "c "), (4, None), (5, "e")]
    assert_rows(csv.read_csv(spark, input_dir, KEY_VALUE_SCHEMA, multiline), expected)
    assert_rows(
        csv.read_csv_by_name(spark, input_dir, KEY_VALUE_SCHEMA, multiline), expected
    )


def test_path_and_escape_can_be_overridden_per_table(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "other/export": 'id,name\n1,"9\\" \\\\"\n',
            "grocery_departments.csv": 'a,b\n1,"9"" \\"\n',
        },
    )
    inputs = Inputs(
        str(tmp_path), {"grocery_aisles": f"{tmp_path}/other"}, {"grocery_aisles": "\\"}
    )
    for name in ("grocery_aisles", "grocery_departments"):
        assert_rows(read_table(spark, inputs, name), [(1, '9" \\')])
    with pytest.raises(ValueError, match="no table named aisles"):
        Inputs(str(tmp_path), {"aisles": "x"})


@pytest.mark.parametrize(
    "name",
    ["grocery_products", "grocery_orders", "fashion_transactions", "fashion_customers"],
)
def test_csv_and_parquet_sources_return_same_rows(spark, awkward_dir, tmp_path, name):
    df = read_table(spark, awkward_dir, name)
    csv.write_csv(df, f"{tmp_path}/{name}.csv")
    assert_rows(
        read_table(
            spark, Inputs(str(tmp_path), multiline=["fashion_transactions"]), name
        ),
        df.collect(),
    )


def test_fashion_columns_are_resolved_by_header_name(spark, tmp_path):
    csv_text = "Price,channel,article_id,customer_id,t_dat\nx,2,007,c,d\n"
    input_dir = write_files(tmp_path, {"fashion_transactions.csv": csv_text})
    assert_rows(
        read_table(spark, input_dir, "fashion_transactions"), [("d", "c", 7, None)]
    )


def test_error_names_missing_table_or_column(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"fashion_transactions.csv": "t_dat,customer_id,article_id\n"}
    )
    with pytest.raises(ValueError, match="no column named price"):
        read_table(spark, input_dir, "fashion_transactions")
    with pytest.raises(storage.MissingInputError, match="grocery_orders"):
        read_table(spark, input_dir, "grocery_orders")


def test_directory_round_trip_preserves_empty_and_hidden_files(spark, tmp_path):
    file_rows = [
        ("a/b c/d/é+%20.jpg", b"\0\1"),
        ("_raw/.hidden", b"x"),
        ("empty.gz", b""),
        ("a/x:y", b"z"),
    ]
    root = f"{tmp_path}/shop 1"
    files_df = create_small_df(spark, file_rows, "file_path string, content binary")
    assert files.write_files(files_df, f"{root}/article_images") == 4
    stored_df = files.with_content(read_file_table(spark, root, "article_images"))
    assert_rows(
        stored_df.select("file_path", "content", "n_bytes"),
        [(*file, len(file[1])) for file in file_rows],
    )
    assert [path.name for path in Path(root).iterdir()] == ["article_images"]


def test_files_are_listed_in_bounded_batches_and_found_without_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "FILES_PER_TASK", 3)
    paths = [f"only/{subdir}/{i}" for subdir in "ab" for i in range(8)]
    root = write_files(tmp_path, dict.fromkeys(paths, b"x"))
    assert_rows(files.list_files(spark, root).select("file_path"), zip(paths))
    requested_df = create_small_df(
        spark, zip(["only/a/1", "only/a/9", "only/b"]), "file_path string"
    )
    assert_rows(
        files.find_files(requested_df, root).select("file_path", "n_bytes"),
        [("only/a/1", 1)],
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = create_small_df(
        spark, [("../outside", b"x")], "file_path string, content binary"
    )
    with pytest.raises(PythonException, match="leads out of"):
        files.write_files(traversal_df, f"{tmp_path}/tree")
    assert not (tmp_path / "outside").exists()


def test_partitioned_table_preserves_columns_and_leading_zeros(spark, tmp_path):
    rows = [("007", 1), ("08", 2)]
    assert_rows(
        storage.write_parquet(
            create_small_df(spark, rows, "id string, n int"), f"{tmp_path}/t", ["id"]
        ),
        rows,
    )


def test_upserts_replace_by_key_across_snapshots_and_replays(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    assert table.read().isEmpty()
    table.upsert(make_key_value_df(spark, (1, "a"), (2, "a"), (3, "a")), 0)
    table.upsert(make_key_value_df(spark, (2, "lost")), 1)
    table.upsert(make_key_value_df(spark, (1, None)), 1)
    table.upsert(make_key_value_df(spark, (3, "c"), (4, "c")), table.next_version())

    assert_rows(
        UpsertTable.open(spark, str(tmp_path)).read(),
        [(1, None), (2, "a"), (3, "c"), (4, "c")],
    )
    assert_rows(table.read(before=1), [(1, "a"), (2, "a"), (3, "a")])
    assert_rows(
        table.read(only=make_key_value_df(spark, (3, None), (9, None)).select("key")),
        [(3, "c")],
    )
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(make_key_value_df(spark, (1, "a")), 0)
    table.append(make_key_value_df(spark, (2, "b")), 1)
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert_rows(table.read(), [(1, "a")])
    assert table.next_version() == 1


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        Path(workspace.get_shared_folder(spark)).name in path
        for path in materialized_df.inputFiles()
    )


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    scratch_df = workspace.materialize(spark.range(3))
    external_df = storage.write_parquet(spark.range(3), f"{tmp_path}/own")
    (scratch_file, *_), derived_df = scratch_df.inputFiles(), scratch_df.select("id")
    workspace.release_materialized(external_df, derived_df)
    assert external_df.count() == scratch_df.count() == 3
    workspace.release_materialized(scratch_df)
    assert not storage.exists(spark, scratch_file)


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
