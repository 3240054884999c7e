"""Tests for the command-line interface."""

import pytest

from tests.support.tables import write_files, append_rows, assert_rows
from tillroll import cli
from tillroll.registry import all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_report_is_written_under_job_name(spark, tmp_path, capsys):
    order_lines = [(1, 10), (1, 10), (1, 11)]
    products = [(10, "tea"), (11,)]
    input_dir = append_rows(
        tmp_path,
        order_products_prior=order_lines,
        order_products_train=[],
        grocery_products=products,
    )
    assert (
        cli.main(
            [
                "top_products_multi_item",
                "--input",
                input_dir,
                "--output",
                f"{tmp_path}/out",
                "--k",
                "1",
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/top_products_multi_item"),
        [(1, 10, "tea", 2)],
    )
    assert "tea" in capsys.readouterr().out


def test_missing_input_fails_with_error_message(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "prepare_transactions",
                "--input",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert "fashion_transactions not found" in capsys.readouterr().err


def test_table_path_and_escape_character_can_be_overridden(spark, tmp_path):
    write_files(
        tmp_path,
        {"export.txt": 't_dat,customer_id,article_id,price\n2024-01-01,"a\\"b",7,1\n'},
    )
    table_args = [
        "--table",
        f"fashion_transactions={tmp_path}/export.txt",
        "--escape",
        "fashion_transactions=\\",
    ]
    assert (
        cli.main(
            [
                "prepare_transactions",
                "--input",
                "nowhere",
                "--output",
                f"{tmp_path}/out",
                *table_args,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/cleaned_transactions").first()[
            "customer_id"
        ]
        == 'a"b'
    )
