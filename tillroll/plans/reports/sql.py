"""DuckDB reference queries for the report jobs."""

from tillroll.plans.sql import CATALOGUE_CTE, DATED_TRANSACTIONS_CTE, ORDER_LINES_CTE

_ORDER_SIZES_CTE = f"""{ORDER_LINES_CTE},
sizes AS (SELECT order_id, count(*) AS n FROM lines WHERE order_id IS NOT NULL GROUP BY order_id),
sized_orders AS (SELECT o.*, coalesce(n, 0) AS num_items FROM grocery_orders o LEFT JOIN sizes USING (order_id))"""

TOP_PRODUCTS_MULTI_ITEM_SQL = f"""
WITH {_ORDER_SIZES_CTE},
ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank, product_id, count(*) AS n_lines
    FROM lines JOIN sizes USING (order_id) WHERE n >= 2 AND product_id IS NOT NULL GROUP BY product_id)
SELECT rank, product_id, product_name, n_lines FROM ranked JOIN grocery_products USING (product_id) WHERE rank <= 10
"""

PRODUCT_REORDER_RATES_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT coalesce(l.product_id, p.product_id) AS product_id, p.product_id IS NOT NULL AS catalogued, product_name,
    count(l.product_id) AS n_lines, count(*) FILTER (reordered = 0) AS n_first,
    count(*) FILTER (reordered = 1) AS n_repeat, avg(reordered) FILTER (reordered IN (0, 1)) AS reorder_rate,
    avg(add_to_cart_order) AS mean_cart_position
FROM (FROM lines WHERE product_id IS NOT NULL) l FULL JOIN grocery_products p ON l.product_id = p.product_id
GROUP BY ALL
"""

CATEGORY_ROLLUP_SQL = f"""
WITH {ORDER_LINES_CTE},
placed AS (SELECT order_id, department_id, aisle_id FROM lines LEFT JOIN grocery_products USING (product_id)),
totals AS (
    SELECT level, department_id, aisle_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
    FROM (
        SELECT 'aisle' AS level, * FROM placed
        UNION ALL SELECT 'department', order_id, department_id, NULL FROM placed
        UNION ALL SELECT 'total', order_id, NULL, NULL FROM placed)
    GROUP BY ALL)
SELECT level, department_id, aisle_id, department, aisle, n_lines, n_orders,
    n_lines / (SELECT count(*) FROM lines) AS share, rank() OVER (PARTITION BY level ORDER BY n_lines DESC)::INT AS rank
FROM totals LEFT JOIN grocery_departments USING (department_id) LEFT JOIN grocery_aisles USING (aisle_id)
"""

WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH {_ORDER_SIZES_CTE},
week AS (SELECT (range // 24)::INT AS order_dow, (range % 24)::INT AS order_hour_of_day FROM range(168))
SELECT order_dow, order_hour_of_day, count(order_id) AS n_orders, count(DISTINCT user_id) AS n_users,
    coalesce(sum(num_items), 0)::BIGINT AS n_lines,
    count(order_id) / nullif(sum(count(order_id)) OVER (), 0) AS order_share
FROM week LEFT JOIN sized_orders USING (order_dow, order_hour_of_day) GROUP BY 1, 2
"""

ORDER_TIMELINE_SQL = f"""
WITH {_ORDER_SIZES_CTE}
SELECT order_id, user_id, order_number, gap AS days_since_prior_order,
    CASE WHEN user_id IS NOT NULL AND order_number IS NOT NULL
        THEN sum(gap) OVER (PARTITION BY user_id ORDER BY order_number NULLS LAST) END AS days_since_first,
    num_items, num_items >= 2 AS multi_item
FROM (SELECT *, coalesce(days_since_prior_order, 0) AS gap FROM sized_orders)
"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""
WITH {_ORDER_SIZES_CTE}
SELECT n AS num_items, count(*) AS n_orders,
    sum(count(*)) OVER (ORDER BY n) / sum(count(*)) OVER () AS cumulative_order_share,
    sum(sum(n)) OVER (ORDER BY n) / sum(sum(n)) OVER () AS cumulative_line_share
FROM sizes GROUP BY n
"""

SALES_TREND_SQL = f"""
WITH {DATED_TRANSACTIONS_CTE}, {CATALOGUE_CTE},
weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, coalesce(colour_group_name, 'Unknown') AS colour,
        count(*) AS units, coalesce(sum(price), 0) AS revenue
    FROM dated LEFT JOIN catalogue USING (article_id) GROUP BY ALL)
SELECT this.*, this.units / sum(this.units) OVER (PARTITION BY this.week_start) AS unit_share,
    this.units - coalesce(previous.units, 0) AS units_change
FROM weekly this LEFT JOIN weekly previous
    ON previous.colour = this.colour AND previous.week_start = this.week_start - 7
"""

TRENDING_ARTICLES_SQL = f"""
WITH {DATED_TRANSACTIONS_CTE},
weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, article_id, count(*) AS units
    FROM dated WHERE article_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT this.*, coalesce(sum(earlier.units), 0) / 4 AS baseline
    FROM weekly this LEFT JOIN weekly earlier
        ON earlier.article_id = this.article_id AND this.week_start - earlier.week_start BETWEEN 7 AND 28
    GROUP BY ALL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY units - baseline DESC, article_id)::INT AS rank,
    article_id, units, baseline, units - baseline AS rise
FROM compared WHERE units > baseline QUALIFY rank <= 10
"""

EXACT_DISTINCT_BUYERS_SQL = f"""
WITH {DATED_TRANSACTIONS_CTE}, {CATALOGUE_CTE},
visits AS (
    SELECT date_trunc('week', day)::DATE AS week_start, coalesce(product_group_name, 'Unknown') AS product_group,
        customer_id
    FROM dated LEFT JOIN catalogue USING (article_id) WHERE customer_id IS NOT NULL),
weekly AS (
    SELECT week_start, product_group, count(*) AS units, count(DISTINCT customer_id) AS buyers_week
    FROM visits GROUP BY ALL)
SELECT weekly.*, count(DISTINCT customer_id) AS buyers_4_weeks
FROM weekly JOIN visits USING (product_group) WHERE weekly.week_start - visits.week_start BETWEEN 0 AND 21 GROUP BY ALL
"""

MONTHLY_PRICES_SQL = f"""
WITH {DATED_TRANSACTIONS_CTE}, {CATALOGUE_CTE}
SELECT date_trunc('month', day)::DATE AS month, coalesce(product_type_name, 'Unknown') AS product_type,
    list_sort(list(price)) AS prices
FROM dated LEFT JOIN catalogue USING (article_id) WHERE price > 0 AND isfinite(price) GROUP BY ALL
"""

WEEKLY_DEMAND_SQL = f"""
WITH {DATED_TRANSACTIONS_CTE},
sales AS (SELECT article_id, day FROM dated WHERE article_id IS NOT NULL),
dates AS (SELECT max(day) AS as_of, false AS is_backtest FROM sales UNION ALL SELECT max(day) - 28, true FROM sales)
SELECT as_of, article_id, weeks_ahead, count(*) FILTER (as_of - day BETWEEN 0 AND 6) AS last_week,
    CASE WHEN is_backtest THEN count(*) FILTER (ceil((day - as_of) / 7) = weeks_ahead) END AS actual
FROM sales, dates, (VALUES (1), (2), (3), (4)) weeks(weeks_ahead)
GROUP BY as_of, is_backtest, article_id, weeks_ahead HAVING min(day) <= as_of
"""
