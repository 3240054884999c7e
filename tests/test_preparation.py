"""Tests for jobs that read raw CSV files."""

import logging
import zlib

import pytest

from tests.support.tables import write_files, assert_rows, get_file_mtimes
from tillroll.plans.preparation.articles import prepare_articles
from tillroll.plans.preparation.fashion_tables import prepare_fashion_tables
from tillroll.plans.preparation.ingestion import SOURCE_TABLES, ingest_raw_exports
from tillroll.plans.preparation.order_lines import clean_order_lines
from tillroll.plans.preparation.transactions import prepare_transactions
from tillroll.plans.reports.order_report import order_report
from tillroll.sources.schemas import TABLES
from tillroll.sources.storage import MissingInputError
from tillroll.sources.tables import Inputs, read_table

LINE_HEADER = "order_id,product_id,add_to_cart_order,reordered\n"
GROCERY_FILES = {
    "grocery_orders.csv": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
    "1,7,prior,1,0,08,\n2,7,prior,2,0,24,3.0\n3,,prior,1,6,,3.0\n4,8,train,1,6,8,30.0\n",
    "grocery_products.csv": 'product_id,product_name,aisle_id,department_id\n10," 9"" pan, \\ ",1,1\n11,"",2,1\n',
    "order_products_prior.csv": LINE_HEADER
    + "1,10,1,1\n2,10,1,1\n2,10,1,2\n3,10,1,\n3,99,2,1\n4,10,1,1\n5,10,1,1\n",
    "order_products_train.csv": LINE_HEADER + "4,11,1,1\n5,99,2,1\n",
}
FASHION_FILES = {
    "fashion_transactions.csv": "t_dat,customer_id,article_id,price,channel\n"
    "2024-02-29,a,0108775015,1.5,1\n2024-02-29,a,108775015,1.5,1\n2023-02-29,b,12345678901,,2\n"
    "2024-03-01,c,,-1,2\n2024-03-01,c,7,0,2\n,d,7,1,1\n,,7,1,1\n",
    "fashion_articles.csv": "article_id,code,prod_name,product_type_name,product_group_name,colour_group_name,"
    'department_name,detail_desc\n0108775015,1,Top,,Upper, red,,"two\nlines"\n8,1,Unsold,,,,,\n',
    "fashion_customers.csv": "customer_id,FN,Active,club_member_status,fashion_news_frequency,age\n"
    "a,1.0,, active ,Monthly,40\na,1.0,, active ,Monthly,30.9\nb,,1.0,x,,101\nc,,,LEFT CLUB,regularly,50\nz,,,,,99\n",
}


def test_order_size_is_counted_before_joins_and_rerun_overwrites_export(
    spark, tmp_path
):
    raw_dir = write_files(tmp_path / "raw", GROCERY_FILES)
    pan_name = ' 9" pan, \\ '
    expected = [
        (2, 7, pan_name, 0, 24),
        (2, 7, pan_name, 0, 24),
        (3, None, pan_name, 6, None),
        (4, 8, pan_name, 6, 8),
        (4, 8, None, 6, 8),
    ]
    for n_files in (None, 1):
        assert_rows(
            clean_order_lines(spark, raw_dir, f"{tmp_path}/out", n_files), expected
        )
    assert len(list(tmp_path.glob("out/cleaned_order_lines/*.csv"))) == 1


def test_order_report_stores_six_sections(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tillroll"):
        report_df = order_report(
            spark, write_files(tmp_path / "raw", GROCERY_FILES), str(tmp_path)
        )
    counts = [("hours", 8, 2), ("hours", 24, 1), ("weekdays", 0, 2), ("weekdays", 6, 2)]
    counts += [("top_aisles", 1, 6), ("top_aisles", 2, 1)]
    other_rows = [
        ("top_products", 10, None, ' 9" pan, \\ ', 6, None),
        ("top_products", 11, None, "", 1, None),
        ("gaps", None, 3.0, None, 2, None),
        ("gaps", None, 30.0, None, 1, None),
        ("reordered", 0, None, None, 0, 0.0),
        ("reordered", 1, None, None, 7, 100.0),
    ]
    assert_rows(
        report_df,
        [(section, item, None, None, n, None) for section, item, n in counts]
        + other_rows,
    )
    assert len(list((tmp_path / "order_report").iterdir())) == 6
    assert "Read 9 order lines" in caplog.text


@pytest.mark.parametrize("later_job", [prepare_articles])
def test_job_raises_on_missing_upstream_output(spark, tmp_path, later_job):
    with pytest.raises(MissingInputError, match="run prepare_transactions first"):
        later_job(
            spark, write_files(tmp_path / "raw", FASHION_FILES), f"{tmp_path}/out"
        )


def test_restart_rebuilds_only_incomplete_outputs(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", FASHION_FILES)
    output_dir = tmp_path / "out"
    prepare_transactions(spark, raw_dir, str(output_dir))
    completed_mtimes = get_file_mtimes(
        output_dir / "cleaned_transactions"
    ) | get_file_mtimes(output_dir / "valid_articles")
    # Simulate an interrupted write with a missing _SUCCESS marker and a truncated part file.
    (output_dir / "market_baskets" / "_SUCCESS").unlink()
    write_files(output_dir, {"market_baskets/part-torn.parquet": b"PAR1"})

    counts = dict(prepare_fashion_tables(spark, raw_dir, str(output_dir)).collect())
    assert counts == {
        "cleaned_transactions": 7,
        "market_baskets": 1,
        "valid_articles": 3,
        "articles_processed": 1,
        "customers_processed": 3,
    }
    assert completed_mtimes.items() <= get_file_mtimes(output_dir).items()


def test_ingestion_overwrites_source_tables(spark, tmp_path):
    headers = {
        f"raw/{name}.csv": ",".join(TABLES[name].names) + "\n"
        for name in SOURCE_TABLES[1:]
    }
    write_files(tmp_path, headers)
    inputs = Inputs(
        f"{tmp_path}/raw",
        {"grocery_orders": f"{tmp_path}/o.txt"},
        {"grocery_orders": "\\"},
    )
    with pytest.raises(MissingInputError, match="grocery_orders not found"):
        ingest_raw_exports(spark, inputs, f"{tmp_path}/shop")
    assert not (tmp_path / "shop").exists()

    write_files(
        tmp_path, {"o.txt": 'a,b,c,d,e,f,g\n1,,"\\"",,,,Infinity\n2,,"",,,,1.5\n'}
    )
    for _ in range(2):
        column_stats = {
            row[:2]: row[2:]
            for row in ingest_raw_exports(spark, inputs, f"{tmp_path}/shop").collect()
        }
    assert column_stats["grocery_orders", "eval_set"] == (2, 1, zlib.crc32(b'"'), None)
    assert column_stats["grocery_orders", "days_since_prior_order"] == (2, 0, None, 1.5)
    assert column_stats["fashion_articles", "prod_name"] == (0, 0, 0, None)
    assert_rows(
        read_table(spark, f"{tmp_path}/shop", "grocery_orders").select("eval_set"),
        [('"',), (None,)],
    )
