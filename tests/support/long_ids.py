"""A small retail dataset with customer IDs long enough to dominate a job's shuffle size."""

from pathlib import Path
from random import Random

from tests.support.pictures import make_solid_png
from tests.support.tables import write_files, append_rows

N_CUSTOMERS = 20
N_ARTICLES = 12
ID_LENGTH = 100_000
ID_BYTES = N_CUSTOMERS * ID_LENGTH


def write(output_dir: Path) -> str:
    """Write a dataset with one transaction per customer and article across four monthly files. IDs are synthetic."""
    customer_ids = [
        Random(seed).randbytes(ID_LENGTH // 2).hex() for seed in range(N_CUSTOMERS)
    ]
    for month in range(4):
        transaction_date, article_ids = f"2024-0{month + 1}-01", range(
            month, N_ARTICLES, 4
        )
        append_rows(
            output_dir,
            fashion_transactions=[
                (transaction_date, customer_id, article_id)
                for article_id in article_ids
                for customer_id in customer_ids
            ],
        )
    append_rows(
        output_dir,
        fashion_articles=[(article_id,) for article_id in range(N_ARTICLES)],
        fashion_customers=[],
    )
    write_files(output_dir, {"article_images/0000000001.jpg": make_solid_png(0)})
    return str(output_dir)
