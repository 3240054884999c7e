"""DuckDB reference queries for the market basket analysis jobs."""

from tillroll.plans.sql import (
    CATALOGUE_CTE,
    DAILY_BASKET_ITEMS_CTE,
    ORDER_LINES_CTE,
    PAIRS_CTE,
    PURCHASES_CTE,
    order_basket_items_cte,
)


def _rule_mining_ctes(support_denominator: int) -> str:
    """Build CTEs that mine frequent itemsets and association rules from a preceding ``members`` CTE.

    Itemsets are extended recursively in ascending item order. Each must appear in at least 10 baskets and have a
    support of at least ``1 / support_denominator``.
    """
    min_count_sql = (
        f"greatest(10, (SELECT n_baskets / {support_denominator} FROM total))"
    )
    return f"""total AS (SELECT count(DISTINCT basket) AS n_baskets FROM members),
occurrences AS (
    SELECT basket, [item] AS items FROM members QUALIFY count(*) OVER (PARTITION BY item) >= {min_count_sql}
    UNION ALL
    SELECT basket, list_append(o.items, item) FROM occurrences o JOIN members USING (basket) WHERE item > o.items[-1]
    QUALIFY count(*) OVER (PARTITION BY o.items, item) >= {min_count_sql}),
itemsets AS (SELECT items, count(*) AS freq, count(*) / (FROM total) AS support FROM occurrences GROUP BY items),
rules AS (
    SELECT a.items AS antecedent, consequent, whole.freq, whole.support, whole.freq / a.freq AS confidence,
        whole.freq / a.freq / c.support AS lift
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets) whole
    JOIN itemsets a ON a.items = [item FOR item IN whole.items IF item != consequent]
    JOIN itemsets c ON c.items = [consequent]
    WHERE 10 * whole.freq >= a.freq)"""


def _rule_match_ctes(min_items: int) -> str:
    """Build CTEs that mine rules from prior orders and match each to the holdout baskets containing its antecedent."""
    return f"""{order_basket_items_cte("order_products_prior")}, {_rule_mining_ctes(500)},
{order_basket_items_cte("order_products_train", "cart_members", min_items)},
carts AS (SELECT basket AS order_id, list(item) AS cart FROM cart_members GROUP BY basket),
fired AS (
    SELECT *, list_contains(cart, consequent) AS confirmed FROM rules JOIN carts ON list_has_all(cart, antecedent))"""


_ORDER_BASKET_ITEMS_CTE = f"{ORDER_LINES_CTE}, {order_basket_items_cte('lines')}"

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_ORDER_BASKET_ITEMS_CTE}, {_rule_mining_ctes(500)} SELECT items, len(items)::INT AS n_items, freq, support FROM itemsets
"""

ASSOCIATION_RULES_SQL = f"WITH RECURSIVE {_ORDER_BASKET_ITEMS_CTE}, {_rule_mining_ctes(500)} SELECT * FROM rules"

FASHION_ASSOCIATION_RULES_SQL = f"WITH RECURSIVE {DAILY_BASKET_ITEMS_CTE}, {_rule_mining_ctes(5000)} SELECT * FROM rules"

MAXIMAL_BUNDLES_SQL = f"""
WITH RECURSIVE {DAILY_BASKET_ITEMS_CTE}, {_rule_mining_ctes(5000)},
maximal AS (
    SELECT items FROM itemsets s WHERE len(items) >= 2 AND NOT EXISTS (
        FROM itemsets larger WHERE len(larger.items) > len(s.items) AND list_has_all(larger.items, s.items)))
SELECT items, len(items)::INT AS n_items, count(DISTINCT basket) AS freq, count(DISTINCT customer_id) AS n_customers
FROM maximal JOIN occurrences USING (items) JOIN members USING (basket) GROUP BY items
"""

CART_SUGGESTIONS_SQL = f"""
WITH RECURSIVE {_rule_match_ctes(min_items=1)}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY best DESC, consequent)::INT AS rank,
    consequent AS product_id, best AS confidence
FROM (SELECT order_id, consequent, max(confidence) AS best FROM fired WHERE NOT confirmed GROUP BY ALL)
QUALIFY rank <= 5
"""

VALIDATE_RULES_SQL = f"""
WITH RECURSIVE {_rule_match_ctes(min_items=2)}
SELECT antecedent, consequent, rules.confidence, count(order_id) AS n_fired, count(*) FILTER (confirmed) AS n_confirmed,
    avg(confirmed::INT) AS holdout_confidence
FROM rules LEFT JOIN fired USING (antecedent, consequent) GROUP BY ALL
"""

AISLE_AFFINITY_SQL = f"""
WITH {ORDER_LINES_CTE},
shelved AS (SELECT order_id, aisle_id AS product_id FROM lines JOIN grocery_products USING (product_id)),
{order_basket_items_cte("shelved")}, {PAIRS_CTE}
SELECT item_a AS aisle_a, item_b AS aisle_b, a.aisle AS name_a, b.aisle AS name_b, n, n * n_baskets / n_a / n_b AS lift
FROM pairs LEFT JOIN grocery_aisles a ON a.aisle_id = item_a LEFT JOIN grocery_aisles b ON b.aisle_id = item_b
"""

EXACT_PAIR_COUNTS_SQL = f"""
WITH {_ORDER_BASKET_ITEMS_CTE}, {PAIRS_CTE} SELECT item_a AS product_a, item_b AS product_b, n, n_baskets FROM pairs
"""

NEXT_PURCHASE_TRANSITIONS_SQL = f"""
WITH {PURCHASES_CTE}, {CATALOGUE_CTE},
visits AS (
    SELECT DISTINCT customer_id, day, coalesce(product_type_name, 'Unknown') AS product_type,
        dense_rank() OVER (PARTITION BY customer_id ORDER BY day) AS visit
    FROM purchases JOIN catalogue USING (article_id)),
steps AS (
    SELECT a.customer_id, a.visit, a.product_type AS from_type, b.product_type AS to_type, b.day - a.day AS gap
    FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND b.visit = a.visit + 1),
starts AS (SELECT from_type, count(DISTINCT (customer_id, visit)) AS n_starts FROM steps GROUP BY from_type)
SELECT from_type, to_type, count(*) AS n_steps, count(DISTINCT customer_id) AS n_customers,
    count(*) / any_value(n_starts) AS probability, avg(gap) AS mean_gap_days
FROM steps JOIN starts USING (from_type) GROUP BY ALL
"""

COPURCHASE_EDGES_SQL = f"""
WITH {DAILY_BASKET_ITEMS_CTE}, {PAIRS_CTE} SELECT item_a, item_b, n, n * n_baskets / n_a / n_b AS lift FROM pairs WHERE n >= 5
"""


def _graph_ctes(edge_filter: str) -> str:
    return f"""links AS (
    SELECT unnest([item_a, item_b]) AS node, unnest([item_b, item_a]) AS neighbour, n FROM pairs WHERE {edge_filter}),
nodes AS (SELECT node, count(*) AS degree, sum(n)::BIGINT AS strength FROM links GROUP BY node)"""


_STRONG_EDGES_CTE = f"{DAILY_BASKET_ITEMS_CTE}, {PAIRS_CTE}, {_graph_ctes('n >= 5 AND n * n_baskets >= 2 * n_a * n_b')}"

STRONG_EDGES_SQL = f"WITH {_STRONG_EDGES_CTE} SELECT * FROM links"

COPURCHASE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_STRONG_EDGES_CTE},
reached AS (
    SELECT node AS start, node FROM links GROUP BY node HAVING node < min(neighbour)
    UNION
    SELECT start, neighbour FROM reached JOIN links USING (node) WHERE neighbour > start)
SELECT node AS article_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size, degree
FROM (SELECT node, min(start) AS component_id FROM reached GROUP BY node) JOIN nodes USING (node)
"""

PRODUCT_CENTRALITY_SQL = f"""
WITH RECURSIVE {_ORDER_BASKET_ITEMS_CTE}, {PAIRS_CTE}, {_graph_ctes("n >= 5")},
scores AS (
    SELECT node, 1 / count(*) OVER () AS score, 0 AS step FROM nodes
    UNION ALL
    SELECT neighbour, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * n / strength), step + 1
    FROM scores JOIN nodes USING (node) JOIN links USING (node) WHERE step < 20 GROUP BY neighbour, step)
SELECT node AS product_id, degree, strength, score FROM nodes JOIN scores USING (node) WHERE step = 20
"""
