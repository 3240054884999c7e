"""A small synthetic retail dataset covering schema-valid edge cases that could break a job."""

import csv
import io
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.pictures import make_solid_png
from tests.support.tables import append_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Unknown",
    "a, b",
    '9" pan',
    '\\"x\\"',
    "end\\",
    " pad ",
    "抹茶 é",
    "two\nlines",
    "#1",
    "null",
]
BAD_DATES = [
    None,
    "",
    "2023-02-29",
    "2024-5-7",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T00",
    "0000-01-01",
    "2024",
]
EDGE_CASE_PRICES = [None, 0.0, -1.0, 1.005, -2.675, 0.125]
EDGE_CASE_CUSTOMER_IDS = [None, "", " ", "C1", "c1 ", "é", "￮", "\U0001f600"]
EDGE_CASE_ARTICLE_IDS = [None, -5, 0, 12345678901, 12345678902, 2**62]
HOT_PRODUCT, HOT_ARTICLE = 1, 108775015


def write(output_dir: Path, seed: int = 7) -> str:
    """Write all tables, splitting each across multiple files."""
    rng = Random(seed)
    for name, rows in (
        _generate_grocery_tables(rng)
        | _generate_fashion_tables(rng)
        | _generate_file_tables(rng)
    ).items():
        rng.shuffle(rows)
        for part in range(3):
            append_rows(output_dir, **{name: rows[part::3]})
    return str(output_dir)


def _maybe_inject_edge_case(
    rng: Random, default: object, edge_cases: list, share: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_grocery_tables(rng: Random) -> dict[str, list]:
    orders = []
    order_lines = {"prior": [], "train": [], "test": []}
    for user_id in [*range(40), 2**40]:
        preferred_products = [2 + user_id % 5 * 4 + position for position in range(4)]
        n_orders = 70 if user_id == 0 else rng.randint(1, 8)
        for order_number in range(1, n_orders + 1):
            order_id = 2**33 + len(orders)
            eval_set = (
                "prior"
                if order_number < n_orders
                else rng.choice(["train", "train", "test"])
            )
            defaults = [
                user_id,
                eval_set,
                order_number,
                rng.randrange(7),
                rng.randrange(24),
                float(rng.randrange(36)),
            ]
            edge_cases = [
                [None],
                [None, "Train"],
                [None, 1, -3],
                [None, 7],
                [None, 24, -1],
                [None, 0.5],
            ]
            orders.append(
                (
                    order_id,
                    *(
                        _maybe_inject_edge_case(rng, *choices)
                        for choices in zip(defaults, edge_cases)
                    ),
                )
            )
            products = [
                product
                for product in [HOT_PRODUCT, *preferred_products, rng.randrange(130)]
                if rng.random() < 0.7
            ]
            for position, product in enumerate(
                products * _maybe_inject_edge_case(rng, 1, [0, 2])
            ):
                defaults, edge_cases = [
                    order_id,
                    product,
                    position,
                    order_number % 2,
                ], [[None, -1], [None, 999], [None], [None, 2]]
                table_rows = order_lines[
                    _maybe_inject_edge_case(rng, eval_set, ["train"])
                ]
                table_rows.append(
                    [
                        _maybe_inject_edge_case(rng, *choices)
                        for choices in zip(defaults, edge_cases)
                    ]
                )
    for eval_set, order_id in [("prior", orders[0][0]), ("train", orders[1][0])]:
        order_lines[eval_set] += [
            (order_id, position % 130, position, 0) for position in range(600)
        ]

    def product(key: int) -> tuple:
        return (
            key,
            EDGE_CASE_TEXTS[key % len(EDGE_CASE_TEXTS)],
            _maybe_inject_edge_case(rng, key % 14, [None, 77]),
            _maybe_inject_edge_case(rng, key % 6, [None, 9]),
        )

    return {
        "grocery_orders": orders,
        "order_products_prior": order_lines["prior"],
        "order_products_train": order_lines["train"],
        "grocery_products": [product(key) for key in range(2, 140)],
        "grocery_aisles": [(key, f"aisle {key}") for key in range(12)],
        "grocery_departments": [(key, f"department {key}") for key in range(5)],
    }


def _generate_fashion_tables(rng: Random) -> dict[str, list]:
    transactions = []
    for customer_id in [*(f"c{i}" for i in range(50)), *EDGE_CASE_CUSTOMER_IDS]:
        article_offset = rng.randrange(6) * 4
        for _ in range(rng.randint(1, 12)):
            transaction_date = str(
                date(2023, 11, 20)
                + timedelta(rng.choice([*range(30), *range(50, 110)]))
            )
            articles = [
                HOT_ARTICLE,
                *range(100 + article_offset, 104 + article_offset),
                rng.randrange(100, 150),
            ]
            for article_id in [
                article_id for article_id in articles if rng.random() < 0.6
            ] * _maybe_inject_edge_case(rng, 1, [2]):
                price = _maybe_inject_edge_case(rng, 9.99, EDGE_CASE_PRICES, share=0.2)
                transactions.append(
                    (
                        _maybe_inject_edge_case(rng, transaction_date, BAD_DATES),
                        customer_id,
                        _maybe_inject_edge_case(rng, article_id, EDGE_CASE_ARTICLE_IDS),
                        price,
                    )
                )
    transactions += [("2023-12-01", "trade", 100 + i % 45, 1.0) for i in range(600)]
    transactions += [
        ("2023-11-21", "c1", 101, math.nan),
        ("2024-01-20", "c2", 102, math.inf),
        (None, None, None, None),
    ]

    article_ids = [HOT_ARTICLE, 1234567890, -5, *range(102, 160)]
    articles = [
        (key, *(rng.choice(EDGE_CASE_TEXTS) for _ in range(6))) for key in article_ids
    ]
    customer_column_values = [
        [*(f"c{i}" for i in range(5, 60)), *EDGE_CASE_CUSTOMER_IDS],
        [None, 1.0],
        [None, 1.0],
        [None, "", " active ", "ACTIVE\t", "Pre-Create", "left club", "x"],
        [None, "", "no", "NONE", "Monthly", " regularly", "\tMonthly"],
        [
            None,
            math.nan,
            math.inf,
            -1.0,
            14.9,
            15.0,
            24.9,
            25.0,
            39.0,
            40.0,
            54.5,
            55.0,
            100.9,
            101.0,
            1e12,
        ],
    ]
    return {
        "fashion_transactions": transactions,
        "fashion_articles": articles + articles[:9],
        "fashion_customers": [
            [rng.choice(values) for values in customer_column_values]
            for _ in range(140)
        ],
    }


def _generate_file_tables(rng: Random) -> dict[str, list]:
    numeric_inputs = [
        "1",
        "08",
        "+3",
        "-4",
        "",
        "3.5",
        "1e2",
        "noon",
        " 5",
        "99999999999",
    ]
    column_values_by_folder = {
        "orders": {name: ["7"] * 30 + numeric_inputs for name in "abcdefg"},
        "products": {
            "id": ["2", "3", "500", "501", "", "x"],
            "name, in full": EDGE_CASE_TEXTS[1:],
            "aisle": numeric_inputs,
            "department": ["1", ""],
        },
        "transactions": {
            "t_dat": ["2023-12-05", "2025-06-01", ""],
            "customer_id": ["c1", ""],
            "article_id": ["0108775015", "101", ""],
            "price": ["1.5", "", "-2", "1e1"],
        },
    }
    deliveries = [("empty/only.csv", datetime(2024, 1, 1), "x,y")]
    for folder, column_values in column_values_by_folder.items():
        for batch_number in range(8):
            buffer = io.StringIO()
            records = [
                [rng.choice(choices) for choices in column_values.values()]
                for _ in range(batch_number * 2)
            ]
            ragged_records = [
                _maybe_inject_edge_case(
                    rng, record, [record[:2], [*record, ""], []], share=0.2
                )
                for record in records
            ]
            csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
                [list(column_values), *ragged_records]
            )
            content = (
                buffer.getvalue().rstrip() if batch_number % 2 else buffer.getvalue()
            )
            deliveries.append(
                (
                    f"{folder}/batch {batch_number}+%.csv",
                    datetime(2024, 1, 1, rng.randrange(3)),
                    content,
                )
            )
        deliveries.append((f"{folder}/again.csv", *deliveries[-1][1:]))

    image_files = {
        "010/0108775015.jpg": make_solid_png(200, 30, 40),
        "re shoot/0108775015.jpg": make_solid_png(10, 200, 40),
        "000/0000000102.jpg": b"",
        "001/0000000102.jpg": make_solid_png(90),
        "000/0000000103.JPG": make_solid_png(1, 2, 3),
        "000/0000000104.jpg.jpg": make_solid_png(4, 5, 6, 0),
        "000/0000000105.jpg": b"<html>not found</html>",
        "000/0000000155.jpg": make_solid_png(20, 30, 240),
        "_raw/_a+b %20:é.jpg": make_solid_png(7, 8, 9),
        "notes.txt": b"retake",
    }
    image_rows = [
        (path, datetime(2023 + i % 2, 6, 1), content)
        for i, (path, content) in enumerate(image_files.items())
    ]
    return {"csv_deliveries": deliveries, "article_images": image_rows}
