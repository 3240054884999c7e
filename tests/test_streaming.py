"""Tests for streaming jobs, covering late data, restarts and micro-batch replay."""

import os
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from tests.support.tables import write_files, append_rows, assert_rows
from tillroll.sources.versioned import UpsertTable
from tillroll.streaming import orders, pairs, photos, transactions
from tillroll.streaming.runner import TriggerConfig

DAY = date(2024, 1, 10)
SALES = [
    {
        "fashion_transactions": [
            ("2024-01-10", "a", 2, 1.0),
            ("2024-1-1", "a", 1, 5.0),
            ("2024-01-10", None, 1, None),
        ]
    },
    {
        "fashion_transactions": [
            ("2024-03-01", "a", 1, 2.0),
            ("2024-03-01", "b", None, -1.0),
        ]
    },
    {
        "fashion_transactions": [
            ("2024-01-10", "a", 1, 4.0),
            ("2024-01-10", "a", 2, 8.0),
        ]
    },
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job after each input batch, simulating a crash just before the second run commits."""

    def run(job, batches, **options):
        for batch_index, tables in enumerate(batches):
            result_df = job(
                spark,
                append_rows(tmp_path / "inbox", **tables),
                f"{tmp_path}/out",
                TriggerConfig(1),
                **options,
            )
            if batch_index == 1:
                commits = list(tmp_path.glob("out/checkpoints/*/commits/*1*"))
                assert commits
                for commit in commits:
                    commit.unlink()
        return result_df

    return run


def test_each_transaction_is_written_exactly_once_to_one_table(
    spark, deliver, tmp_path
):
    status_counts_df = (
        deliver(transactions.stream_clean_transactions, SALES).groupBy("status").count()
    )
    assert_rows(
        status_counts_df,
        [("clean", 4), ("bad_date", 1), ("no_customer", 1), ("no_article", 1)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantined_transactions")
    assert_rows(
        quarantine_df.filter("status = 'bad_date'"),
        [("2024-1-1", "a", 1, 5.0, "bad_date")],
    )


def test_late_row_updates_existing_basket(deliver):
    assert_rows(
        deliver(transactions.stream_baskets, SALES),
        [("a", DAY, ["0000000001", "0000000002", "0000000002"])],
    )


def test_each_sale_is_counted_in_seven_sliding_windows(deliver, tmp_path):
    append_rows(tmp_path / "inbox", fashion_articles=[(1, None, None, "Shoes")] * 2)
    march = date(2024, 3, 1)
    daily_totals = [
        (DAY, "Shoes", 2, 4.0),
        (DAY, "Unknown", 2, 9.0),
        (march, "Shoes", 1, 2.0),
        (march, "Unknown", 1, -1.0),
    ]
    expected = [
        (day - timedelta(offset), *totals)
        for day, *totals in daily_totals
        for offset in range(7)
    ]
    assert_rows(deliver(transactions.stream_sales_trend, SALES), expected)


def test_purchase_day_spanning_batches_is_counted_once(deliver):
    march = date(2024, 3, 1)
    expected = [("a", DAY, march, 2, 4, 15.0), ("b", march, march, 1, 1, -1.0)]
    assert_rows(deliver(transactions.stream_customer_totals, SALES), expected)


def test_lines_are_buffered_until_order_and_second_line_arrive(deliver, tmp_path):
    append_rows(tmp_path / "inbox", grocery_products=[(10, "tea"), (11, "")])
    batches = [
        {
            "grocery_orders": [(1, 7, None, 1, 0, 8), (3,), (4,)],
            "order_products_prior": [
                (1, 10),
                (2, 10),
                (2, 10),
                (4, 10),
                (5, 10),
                (5, 10),
                (None, 10),
            ],
            "order_products_train": [],
        },
        {"order_products_train": [(1, None), (3, 11)]},
        {
            "grocery_orders": [(2, None, None, 1, 6, 24)],
            "order_products_prior": [(1, 11), (3, 99)],
        },
    ]
    expected = [
        (1, 7, "tea", 0, 8),
        (1, 7, "", 0, 8),
        *[(2, None, "tea", 6, 24)] * 2,
        (3, None, "", None, None),
    ]
    assert_rows(deliver(orders.stream_clean_order_lines, batches), expected)


def test_order_is_counted_once_per_pair(deliver):
    batches = [
        {
            "order_products_prior": [(1, 10), (1, 11), (1, 11), (2, 11), (None, 10)],
            "order_products_train": [],
        },
        {"order_products_train": [(1, 10), (2, 10), (2, 12), (2, None)]},
        {"order_products_prior": [(1, 12), (3, 10), (3, 13)]},
    ]
    assert_rows(
        deliver(pairs.stream_pair_counts, batches, min_orders=2),
        [(10, 11, 2), (10, 12, 2), (11, 12, 2)],
    )


def test_orders_that_grow_large_are_counted_once_per_pair(
    spark, deliver, small_limits, tmp_path
):
    order_updates = [
        {1: range(4), 2: range(9), 3: range(2)},
        {1: range(3, 7), 2: range(8, 12), 3: [6], 4: [6, 11]},
        {1: [11], 3: range(2, 8)},
    ]
    lines = [
        [(order, product) for order in update for product in update[order]]
        for update in order_updates
    ]
    baskets = [
        {product for update in order_updates for product in update.get(order, [])}
        for order in range(1, 5)
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    batches = [
        {"order_products_prior": rows, "order_products_train": []} for rows in lines
    ]
    result_df = deliver(pairs.stream_pair_counts, batches, min_orders=2)
    assert_rows(result_df, [(*pair, n) for pair, n in counts.items() if n >= 2])
    assert_rows(
        UpsertTable.open(spark, f"{tmp_path}/out/pair_counts").read(),
        result_df.collect(),
    )


def test_batch_upserts_total_counts_only_for_changed_pairs(spark, deliver, tmp_path):
    small_order_lines = [
        (order, product)
        for order in range(10)
        for product in ((1, 2) if order < 5 else (900, 901))
    ]
    batches = [{"order_products_prior": small_order_lines, "order_products_train": []}]
    batches.append({"order_products_prior": [(99, product) for product in range(513)]})
    assert_rows(deliver(pairs.stream_pair_counts, batches), [(1, 2, 6), (900, 901, 5)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/pair_counts/version=1"), [(1, 2, 6)]
    )
    with pytest.raises(ValueError, match="at least 5 orders"):
        pairs.stream_pair_counts(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out", min_orders=2
        )


def test_older_image_does_not_overwrite_newer_image(deliver):
    old_ts = datetime(2023, 1, 1)
    new_ts = datetime(2024, 1, 1)
    batches = [
        {
            "article_images": [
                ("b/1.jpg", new_ts, b"new"),
                ("b/2.jpg", old_ts, b"old"),
                ("b/3.jpg", new_ts, b"tie"),
            ]
        },
        {
            "article_images": [
                ("a/1.jpg", old_ts, b"late"),
                ("c/2.jpg", new_ts, b"newer"),
                ("4.JPG", new_ts, b"x"),
            ]
        },
        {"article_images": [("a/3.jpg", new_ts, b"first"), ("a/2.jpg", new_ts, b"")]},
    ]
    expected = [
        ("1", "b/1.jpg", 3, b"new"),
        ("2", "c/2.jpg", 5, b"newer"),
        ("3", "a/3.jpg", 5, b"first"),
    ]
    assert_rows(deliver(photos.stream_pack_images, batches), expected)


def test_stream_reads_raw_image_files_with_old_timestamps(spark, tmp_path):
    images_dir = tmp_path / "in box" / "article_images"
    write_files(images_dir, {"a b/1.jpg": b"new"})
    photos.stream_pack_images(spark, str(images_dir.parent), f"{tmp_path}/out")
    write_files(images_dir, {"a/1.jpg": b"old", "a/2.jpg": b"old"})
    for path in (images_dir / "a").iterdir():
        os.utime(path, (1e9, 1e9))
    packed_df = photos.stream_pack_images(
        spark, str(images_dir.parent), f"{tmp_path}/out"
    )
    assert_rows(packed_df, [("1", "a b/1.jpg", 3, b"new"), ("2", "a/2.jpg", 3, b"old")])


def test_stream_reads_transactions_from_csv(spark, tmp_path):
    header = "t_dat,customer_id,article_id,price\n"
    files = {
        "1.csv": header + "2024-01-10,a,007,x\n",
        "2.csv": header + "2024-01-10,a,7,1.5\r\n",
    }
    write_files(tmp_path / "fashion_transactions.csv", files)
    baskets_df = transactions.stream_baskets(
        spark, str(tmp_path), f"{tmp_path}/out", TriggerConfig(1)
    )
    assert_rows(baskets_df, [("a", DAY, ["0000000007"] * 2)])
