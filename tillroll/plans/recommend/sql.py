"""DuckDB SQL equivalents of the recommendation jobs that do not train a model."""

from tillroll.plans.sql import (
    COHORTS_CTE,
    DAILY_BASKET_ITEMS_CTE,
    ORDER_LINES_CTE,
    PAIRS_CTE,
    PURCHASES_CTE,
    USER_PRODUCTS_CTE,
)

# Requires a preceding "lists" CTE with the array columns "recommended" and "truth".
_SCORED_CTE = """scored AS (
    SELECT * EXCLUDE (hits, precisions), precisions / len(truth) AS ap, precisions / least(len(truth), 12) AS ap_at_12,
        coalesce(list_sum([1 / log2(h + 1) FOR h IN hits]), 0)
            / list_sum([1 / log2(h + 2) FOR h IN range(least(len(truth), 12))]) AS ndcg_at_12
    FROM (
        SELECT *, coalesce(list_sum([list_position(hits, h) / h FOR h IN hits]), 0) AS precisions
        FROM (SELECT *, [h FOR h IN range(1, 13) IF list_contains(truth, recommended[h])] AS hits FROM lists)))"""

PURCHASES_SQL = f"WITH {PURCHASES_CTE} SELECT * FROM purchases"

INDEX_IDS_SQL = """
SELECT 'customer' AS kind, customer_id AS source_id, (row_number() OVER (ORDER BY customer_id) - 1)::INT AS id_int
FROM fashion_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'article', article_id::VARCHAR, (row_number() OVER (ORDER BY article_id) - 1)::INT
FROM fashion_transactions WHERE article_id IS NOT NULL GROUP BY article_id
"""

EXTEND_ID_INDEX_SQL = f"""
WITH {PURCHASES_CTE}
SELECT 'customer' AS kind, customer_id AS source_id,
    (row_number() OVER (ORDER BY bool_and(held_out), customer_id) - 1)::INT AS id_int, bool_and(held_out) AS is_new
FROM purchases GROUP BY customer_id
UNION ALL
SELECT 'article', article_id::VARCHAR, (row_number() OVER (ORDER BY bool_and(held_out), article_id) - 1)::INT,
    bool_and(held_out)
FROM purchases GROUP BY article_id
"""

TEMPORAL_SPLIT_SQL = f"""
WITH {PURCHASES_CTE}
SELECT if(held_out, 'val', 'train') AS split, day AS t_dat_date,
    (dense_rank() OVER (ORDER BY customer_id) - 1)::INT AS user_id_int,
    (dense_rank() OVER (ORDER BY article_id) - 1)::INT AS item_id_int, 1::DOUBLE AS rating
FROM purchases
"""

COLD_START_REPORT_SQL = f"""
WITH {PURCHASES_CTE},
classed AS (
    SELECT *, bool_or(NOT held_out) OVER (PARTITION BY customer_id) AS customer_known,
        bool_or(NOT held_out) OVER (PARTITION BY article_id) AS article_known
    FROM purchases QUALIFY held_out),
classes(customer_known, article_known) AS (VALUES (true, true), (true, false), (false, true), (false, false))
SELECT customer_known, article_known, count(day) AS n_purchases, count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT article_id) AS n_articles, count(day) / nullif((SELECT count(*) FROM classed), 0) AS share
FROM classes LEFT JOIN classed USING (customer_known, article_known) GROUP BY 1, 2
"""

REPURCHASE_RANKING_SCORES_SQL = f"""
WITH {PURCHASES_CTE},
favourites AS (
    SELECT customer_id, list(article_id ORDER BY units DESC, last_day DESC, article_id)[:12] AS recommended
    FROM (
        SELECT customer_id, article_id, count(*) AS units, max(day) AS last_day
        FROM purchases WHERE NOT held_out GROUP BY ALL)
    GROUP BY customer_id),
lists AS (
    SELECT customer_id, recommended, list_sort(list(DISTINCT article_id)) AS truth
    FROM favourites JOIN purchases USING (customer_id) WHERE held_out GROUP BY ALL),
{_SCORED_CTE}
SELECT * FROM scored
"""

BESTSELLER_BACKTEST_SQL = f"""
WITH {PURCHASES_CTE},
weekly AS (SELECT *, date_trunc('week', day)::DATE AS week_start FROM purchases),
best AS (
    SELECT sales.week_start + 7 AS week_start, list(article_id ORDER BY units DESC, article_id)[:12] AS recommended
    FROM (SELECT week_start, article_id, count(*) AS units FROM weekly GROUP BY ALL) sales GROUP BY sales.week_start),
lists AS (
    SELECT week_start, customer_id, recommended, list(DISTINCT article_id) AS truth
    FROM weekly JOIN best USING (week_start) GROUP BY ALL),
{_SCORED_CTE}
SELECT week_start, recommended, count(*) AS n_users, avg(ap) AS map_score, avg(ap_at_12) AS map_at_12,
    avg(ndcg_at_12) AS ndcg_at_12
FROM scored GROUP BY ALL
"""

COHORT_BESTSELLERS_SQL = f"""
WITH {PURCHASES_CTE}, {COHORTS_CTE},
sales AS (
    SELECT coalesce(cohort, 'unknown') AS cohort, article_id, count(DISTINCT customer_id) AS n_buyers, count(*) AS units
    FROM purchases LEFT JOIN cohorts USING (customer_id) WHERE held_out GROUP BY 1, 2)
SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY n_buyers DESC, units DESC, article_id)::INT AS rank,
    article_id, n_buyers, units
FROM sales QUALIFY rank <= 12
"""

BUY_AGAIN_LISTS_SQL = f"""
WITH {ORDER_LINES_CTE},
used AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY user_id) AS all_orders
    FROM lines JOIN grocery_orders USING (order_id) WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
habits AS (
    SELECT user_id, product_id, all_orders, count(DISTINCT order_id) AS n_orders, max(order_number) AS last_order_number
    FROM used GROUP BY ALL)
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY n_orders DESC, last_order_number DESC NULLS LAST, product_id)::INT AS rank,
    product_id, n_orders, last_order_number, n_orders / all_orders AS order_share
FROM habits QUALIFY rank <= 12
"""

PRODUCT_NEIGHBOURS_SQL = f"""
WITH {USER_PRODUCTS_CTE}, members AS (SELECT user_id AS basket, product_id AS item FROM shopper_products), {PAIRS_CTE},
links AS (
    SELECT unnest([item_a, item_b]) AS product_id, unnest([item_b, item_a]) AS neighbour_id, n, n_a * n_b AS spread
    FROM pairs WHERE n >= 3)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY n * n / spread DESC, neighbour_id)::INT AS rank,
    neighbour_id, n AS n_shared, n / sqrt(spread) AS similarity
FROM links QUALIFY rank <= 10
"""

NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH {DAILY_BASKET_ITEMS_CTE}, {PAIRS_CTE},
partners AS (
    FROM (SELECT unnest([item_a, item_b]) AS article_id, unnest([item_b, item_a]) AS partner, n FROM pairs WHERE n >= 2)
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY n DESC, partner) <= 20),
owned AS (SELECT DISTINCT customer_id, article_id FROM purchases),
votes AS (
    SELECT customer_id, partner AS article_id, sum(n)::BIGINT AS score, count(*) AS n_sources
    FROM owned JOIN partners USING (article_id) GROUP BY 1, 2)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, article_id)::INT AS rank,
    article_id, score, n_sources
FROM votes ANTI JOIN owned USING (customer_id, article_id) QUALIFY rank <= 12
"""

REORDER_LABELS_SQL = """
WITH next_orders AS (FROM grocery_orders WHERE eval_set = 'train'),
bought_next AS (
    SELECT DISTINCT user_id, product_id, 1 AS label FROM order_products_train JOIN next_orders USING (order_id))
SELECT user_id, product_id, count(DISTINCT order_id) AS n_orders,
    CASE WHEN user_id IN (SELECT user_id FROM next_orders) THEN coalesce(max(label), 0) END AS label
FROM order_products_prior JOIN grocery_orders USING (order_id) LEFT JOIN bought_next USING (user_id, product_id)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
"""
