"""Tests for scanning and loading CSV deliveries."""

from datetime import date, datetime

import pytest

from tests.support.tables import write_files, append_rows, assert_rows, get_file_mtimes
from tillroll.plans.deliveries.late_transactions import (
    load_late_transactions,
    read_monthly_transactions,
)
from tillroll.plans.deliveries.product_catalog import upsert_product_catalog
from tillroll.plans.deliveries.scans import csv_scan_inferred, csv_scan_typed
from tillroll.sources.tables import read_table

SALES_HEADER = "t_dat,customer_id,article_id,price\n"
PRODUCT_HEADER = "product_id,product_name,aisle_id,department_id\n"


def test_malformed_record_keeps_valid_fields(spark, tmp_path):
    # The malformed records are synthetic.
    records = '1,2,"a ""b""",08,1,1,1.5\r\n\r\n2,,x,3.5,1,noon,\r\n3,4\r\n4,1,x,1,1,1,1,extra\r\n,,,,,,'
    files = {
        "orders/a b.csv": f"a,b,c,d,e,f,g\r\n{records}",
        "orders/none.csv": "a,b\n",
    }
    write_files(tmp_path / "csv_deliveries", files)
    scanned_df = csv_scan_typed(spark, str(tmp_path))
    expected = [
        (1, 2, 'a "b"', 8, 1, 1, 1.5, False),
        (2, None, "x", None, 1, None, None, True),
        (3, 4, None, None, None, None, None, True),
        (4, 1, "x", 1, 1, 1, 1.0, True),
        (None, None, None, None, None, None, None, False),
    ]
    assert_rows(scanned_df, [("orders/a b.csv", *row) for row in expected])
    assert scanned_df.filter("malformed").count() == 3


def test_single_mismatched_value_widens_inferred_type(spark, tmp_path):
    files = {
        "s/1.csv": "id,n,day,note\n007,1,2024-02-29\n",
        "s/2.csv": "other,names\n12,1e3,,,surplus\n",
    }
    write_files(tmp_path / "csv_deliveries", files | {"t/1.csv": "x"})
    expected = [
        ("s", 1, "id", "integer", 2, 0, 1),
        ("s", 2, "n", "double", 2, 0, 0),
        ("s", 3, "day", "date", 1, 1, 0),
        ("s", 4, "note", "string", 0, 2, 0),
        ("t", 1, "x", "string", 0, 0, 0),
    ]
    assert_rows(csv_scan_inferred(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("form", ["tree", "parquet"])
def test_scans_read_all_files_and_handle_mixed_line_endings(spark, tmp_path, form):
    files = {
        "orders/_b.csv": "\ufeffid\nx\n",
        "orders/a.csv": "h\r\n1,2,e,3,4,5,6\n1,2,e,3,4,5,7\r\n1,2,e,3,4,5,8\n",
    }
    if form == "tree":
        write_files(tmp_path / "csv_deliveries", files)
    else:
        append_rows(
            tmp_path,
            csv_deliveries=[(path, None, content) for path, content in files.items()],
        )
    typed_df = csv_scan_typed(spark, str(tmp_path)).select(
        "days_since_prior_order", "malformed"
    )
    assert_rows(typed_df, [(6.0, False), (7.0, False), (8.0, False), (None, True)])
    assert_rows(
        csv_scan_inferred(spark, str(tmp_path)),
        [("orders", 1, "id", "string", 4, 0, 0)],
    )


def test_late_files_load_once_without_rewriting_existing_files(spark, tmp_path):
    input_dir = tmp_path / "shop"
    output_dir = tmp_path / "out"
    append_rows(
        input_dir,
        fashion_transactions=[("2024-01-05", "a", 1, 1.0), ("2024-02-05", "a", 1, 2.0)],
    )
    late_csv = SALES_HEADER + "2024-02-06,b,07,4\n2024-02-06,b,07,4\n2024-02-07,b\n"
    write_files(input_dir / "csv_deliveries", {"transactions/1.csv": late_csv})
    load_late_transactions(spark, str(input_dir), str(output_dir))
    original_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output_dir).items()
        if path.suffix == ".parquet"
    }

    write_files(
        input_dir / "csv_deliveries",
        {
            "transactions/2.csv": late_csv,
            "transactions/3.csv": SALES_HEADER + "n/a,c,x,y",
        },
    )
    expected = [
        (date(2024, 1, 1), 1, 0, 1.0),
        (date(2024, 2, 1), 1, 2, 10.0),
        (None, 0, 1, 0.0),
    ]
    assert_rows(
        load_late_transactions(spark, str(input_dir), str(output_dir)), expected
    )

    # Simulate a crash after writing the rows but before recording the files as loaded.
    (output_dir / "loaded_files" / "version=2" / "_SUCCESS").unlink()
    assert read_monthly_transactions(spark, str(output_dir)).count() == 4
    for _ in range(2):
        assert_rows(
            load_late_transactions(spark, str(input_dir), str(output_dir)), expected
        )
    assert original_mtimes.items() <= get_file_mtimes(output_dir).items()
    assert_rows(
        spark.read.parquet(f"{output_dir}/rejected_transactions"),
        [("transactions/1.csv", 3, "2024-02-07,b", 1)],
    )


def test_stale_delivery_does_not_overwrite_newer_product(spark, tmp_path):
    catalog = [(1, "old", 1, 1), (2, "kept", 1, 1)]
    output_dir = f"{tmp_path}/out"
    newer = (
        "products/b.csv",
        datetime(2024, 1, 2),
        PRODUCT_HEADER + "1,first,1,1\n1, last ,,2\n2,bad,tbd,1\n",
    )
    older = (
        "products/c.csv",
        datetime(2024, 1, 1),
        PRODUCT_HEADER + "1,stale,1,1\n3,,4,5\n",
    )
    for run, delivery in enumerate([newer, older, older]):
        input_dir = append_rows(
            tmp_path / str(run), grocery_products=catalog, csv_deliveries=[delivery]
        )
        merged_df = upsert_product_catalog(spark, input_dir, output_dir)

    expected = [
        (1, " last ", None, 2, "updated"),
        (2, "kept", 1, 1, "kept"),
        (3, None, 4, 5, "inserted"),
    ]
    assert_rows(merged_df, expected)
    assert_rows(
        read_table(spark, output_dir, "grocery_products"), [row[:4] for row in expected]
    )
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_products").select(
        "file_path", "record"
    )
    assert_rows(rejected_df, [("products/b.csv", "2,bad,tbd,1")])


def test_catalog_can_be_upserted_in_place(spark, tmp_path):
    delivery = ("products/a.csv", datetime(2024, 1, 1), PRODUCT_HEADER + "2,new,1,1\n")
    data_dir = append_rows(
        tmp_path, grocery_products=[(1, "old", 1, 1)], csv_deliveries=[delivery]
    )
    assert_rows(
        upsert_product_catalog(spark, data_dir, data_dir),
        [(1, "old", 1, 1, "kept"), (2, "new", 1, 1, "inserted")],
    )
    assert_rows(
        read_table(spark, data_dir, "grocery_products"),
        [(1, "old", 1, 1), (2, "new", 1, 1)],
    )
    assert_rows(
        spark.read.parquet(f"{data_dir}/grocery_products.parquet.old-0"),
        [(1, "old", 1, 1)],
    )

    # Simulate a crash after backing up the old table but before moving the new one into place.
    (tmp_path / "grocery_products.parquet").rename(
        tmp_path / "grocery_products.parquet.next"
    )
    assert upsert_product_catalog(spark, data_dir, data_dir).count() == 2
