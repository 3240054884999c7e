"""Shared SQL fragments for the DuckDB reference queries, which compute job results independently of Spark.

Each job package has a module of reference queries, and the tests compare their results with the Spark output.
Fragments with a CTE suffix contain one or more common table expressions.
"""


def parse_date_sql(column: str = "t_dat") -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` date, yielding null for invalid values."""
    format_check = (
        rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({column} AS DATE) END"


def pad_id_sql(column: str = "article_id") -> str:
    """Return SQL that zero-pads an ID to a ten-character string."""
    return f"lpad({column}::VARCHAR, 10, '0')"


def order_basket_items_cte(
    lines_table: str, name: str = "members", min_items: int = 2
) -> str:
    """Build a CTE of deduplicated (``basket``, ``item``) rows for orders with at least ``min_items`` distinct items."""
    return f"""{name} AS (
    SELECT * FROM (
        SELECT DISTINCT order_id AS basket, product_id AS item FROM {lines_table}
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY basket) >= {min_items})"""


ORDER_LINES_CTE = "lines AS (SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)"

USER_PRODUCTS_CTE = f"""{ORDER_LINES_CTE},
shopper_products AS (
    SELECT DISTINCT user_id, product_id FROM lines JOIN grocery_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"""

DATED_TRANSACTIONS_CTE = f"dated AS (SELECT * FROM (SELECT *, {parse_date_sql()} AS day FROM fashion_transactions) WHERE day IS NOT NULL)"

CATALOGUE_CTE = "catalogue AS (SELECT DISTINCT * FROM fashion_articles)"

PURCHASES_CTE = f"""{DATED_TRANSACTIONS_CTE},
purchases AS (
    SELECT customer_id, article_id, day, day > max(day) OVER () - 28 AS held_out FROM dated
    WHERE customer_id IS NOT NULL AND article_id IS NOT NULL)"""

DAILY_BASKET_ITEMS_CTE = f"""{PURCHASES_CTE},
members AS (
    SELECT * FROM (SELECT DISTINCT day || customer_id AS basket, customer_id, article_id AS item FROM purchases)
    QUALIFY count(*) OVER (PARTITION BY basket) >= 2)"""

# Requires a preceding CTE named "members".
PAIRS_CTE = """item_counts AS (SELECT item, count(*) AS n FROM members GROUP BY item),
pairs AS (
    SELECT met.*, a.n AS n_a, b.n AS n_b, (SELECT count(DISTINCT basket) FROM members) AS n_baskets
    FROM (
        SELECT x.item AS item_a, y.item AS item_b, count(*) AS n
        FROM members x JOIN members y ON x.basket = y.basket AND x.item < y.item GROUP BY ALL) met
    JOIN item_counts a ON a.item = item_a JOIN item_counts b ON b.item = item_b)"""

VALID_AGE_EXPR = "CASE WHEN trunc(age) BETWEEN 15 AND 100 THEN trunc(age)::INT END"

COHORTS_CTE = f"""cohorts AS (
    SELECT customer_id, CASE WHEN age < 25 THEN '15-24' WHEN age < 40 THEN '25-39' WHEN age < 55 THEN '40-54'
        WHEN age <= 100 THEN '55-100' ELSE 'unknown' END AS cohort
    FROM (SELECT customer_id, min({VALID_AGE_EXPR}) AS age FROM fashion_customers GROUP BY customer_id)
    WHERE customer_id IS NOT NULL)"""

# Parsed records of the delivered CSV files. The header row has place = 1, and empty fields become null.
RECORDS_CTE = r"""records AS (
    SELECT file_path, delivered_at, place, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (
        SELECT file_path, delivered_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^\r\n])+') AS lines FROM csv_deliveries)))"""

INTEGER_PATTERN_SQL = r"'[+-]?\d+'"
DECIMAL_PATTERN_SQL = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def cast_field_sql(index: int, sql_type: str) -> str:
    """Return SQL that casts the field at the 1-based ``index`` to a numeric type, yielding null for invalid values."""
    pattern = DECIMAL_PATTERN_SQL if sql_type == "DOUBLE" else INTEGER_PATTERN_SQL
    return f"CASE WHEN regexp_full_match(fields[{index}], {pattern}) THEN try_cast(fields[{index}] AS {sql_type}) END"
