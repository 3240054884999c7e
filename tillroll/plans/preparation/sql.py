"""DuckDB SQL equivalents of the preparation jobs."""

from tillroll.plans.sql import (
    ORDER_LINES_CTE,
    VALID_AGE_EXPR,
    pad_id_sql,
    parse_date_sql,
)

BUILD_BASKETS_SQL = f"""
SELECT nullif(customer_id, '') AS customer_id, {parse_date_sql()} AS t_dat_date, list_sort(list({pad_id_sql()})) AS items
FROM fashion_transactions WHERE article_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

LIST_SOLD_ARTICLES_SQL = f"""
SELECT DISTINCT {pad_id_sql()} AS article_id FROM fashion_transactions WHERE article_id IS NOT NULL
"""


def _build_checks_sql(table: str, **failure_conditions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed "
        f"FROM (SELECT {condition} AS failed FROM {table} t)"
        for name, condition in failure_conditions.items()
    )


def _missing_key_sql(key: str, table: str) -> str:
    return f"{key} IS NOT NULL AND NOT EXISTS (FROM {table} other WHERE other.{key} = t.{key})"


_LINE_CHECKS_SQL = _build_checks_sql(
    "lines",
    null_id="order_id IS NULL OR product_id IS NULL",
    unknown_order=_missing_key_sql("order_id", "grocery_orders"),
    unknown_product=_missing_key_sql("product_id", "grocery_products"),
    repeated_line="order_id IS NOT NULL AND product_id IS NOT NULL "
    "AND row_number() OVER (PARTITION BY order_id, product_id) > 1",
    single_line="order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) = 1",
    bad_flag="reordered IS NULL OR reordered NOT IN (0, 1)",
)
_ORDER_CHECKS_SQL = _build_checks_sql(
    "grocery_orders",
    null_user="user_id IS NULL",
    bad_time="(order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23) IS NOT TRUE",
    missing_gap="order_number > 1 AND days_since_prior_order IS NULL",
    no_lines=f"eval_set IS DISTINCT FROM 'test' AND {_missing_key_sql('order_id', 'lines')}",
)
AUDIT_GROCERY_INPUTS_SQL = (
    f"WITH {ORDER_LINES_CTE} {_LINE_CHECKS_SQL} UNION ALL {_ORDER_CHECKS_SQL}"
)

_TRANSACTION_CHECKS_SQL = _build_checks_sql(
    "fashion_transactions",
    bad_date=f"{parse_date_sql()} IS NULL",
    null_id="customer_id IS NULL OR article_id IS NULL",
    long_article_id="length(article_id::VARCHAR) > 10",
    unknown_article=_missing_key_sql("article_id", "fashion_articles"),
    unknown_customer=_missing_key_sql("customer_id", "fashion_customers"),
    bad_price="(price > 0 AND isfinite(price)) IS NOT TRUE",
)
_CUSTOMER_CHECKS_SQL = _build_checks_sql(
    "fashion_customers",
    repeated_customer="customer_id IS NOT NULL AND row_number() OVER (PARTITION BY customer_id) > 1",
    bad_age=f"{VALID_AGE_EXPR} IS NULL",
)
_ARTICLE_CHECKS_SQL = _build_checks_sql(
    "fashion_articles",
    repeated_article="row_number() OVER (PARTITION BY article_id) > 1",
    unsold_article=_missing_key_sql("article_id", "fashion_transactions"),
)
AUDIT_FASHION_INPUTS_SQL = f"{_TRANSACTION_CHECKS_SQL} UNION ALL {_CUSTOMER_CHECKS_SQL} UNION ALL {_ARTICLE_CHECKS_SQL}"
