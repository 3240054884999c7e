"""DuckDB reference queries for the customer jobs."""

from tillroll.plans.sql import (
    COHORTS_CTE,
    DATED_TRANSACTIONS_CTE,
    ORDER_LINES_CTE,
    PAIRS_CTE,
    USER_PRODUCTS_CTE,
)

CUSTOMER_RFM_SQL = f"""
WITH {DATED_TRANSACTIONS_CTE},
figures AS (
    SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency, count(DISTINCT day) AS frequency,
        coalesce(sum(try_cast(price::VARCHAR AS DECIMAL(28, 2))), 0) AS spend
    FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, recency, frequency, spend::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM figures
"""

AGE_COHORTS_SQL = f"""
WITH {COHORTS_CTE}
SELECT cohort, count(DISTINCT c.customer_id) AS n_customers, count(DISTINCT t.customer_id) AS n_buyers,
    count(t.customer_id) AS units, coalesce(sum(price), 0) AS revenue
FROM cohorts c LEFT JOIN fashion_transactions t ON t.customer_id = c.customer_id GROUP BY cohort
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {DATED_TRANSACTIONS_CTE},
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY first_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(day))::DATE AS first_month FROM dated GROUP BY customer_id)
    WHERE customer_id IS NOT NULL)
SELECT first_month, date_diff('month', first_month, day)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention, coalesce(sum(price), 0) AS revenue
FROM dated JOIN firsts USING (customer_id) GROUP BY 1, 2, 3
"""

SHOPPER_PROFILES_SQL = f"""
WITH {ORDER_LINES_CTE},
rhythm AS (
    SELECT user_id, count(*) AS n_orders, avg(days_since_prior_order) AS mean_gap_days
    FROM grocery_orders WHERE user_id IS NOT NULL GROUP BY user_id),
hours AS (
    SELECT user_id, order_hour_of_day AS usual_hour FROM grocery_orders
    WHERE order_hour_of_day BETWEEN 0 AND 23 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, order_hour_of_day) = 1),
bought AS (
    SELECT user_id, count(*) AS n_lines, count(DISTINCT product_id) AS n_products,
        count(*) / count(DISTINCT order_id) AS mean_basket_size,
        avg(reordered) FILTER (reordered IN (0, 1)) AS reorder_rate
    FROM lines JOIN grocery_orders USING (order_id) GROUP BY user_id)
SELECT rhythm.*, usual_hour, coalesce(n_lines, 0) AS n_lines, coalesce(n_products, 0) AS n_products,
    mean_basket_size, reorder_rate
FROM rhythm LEFT JOIN hours USING (user_id) LEFT JOIN bought USING (user_id)
"""

DEPARTMENT_LINES_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT user_id, department_id, count(*) AS n_lines
FROM lines JOIN grocery_orders USING (order_id) JOIN grocery_products USING (product_id)
WHERE user_id IS NOT NULL AND department_id IS NOT NULL GROUP BY ALL
"""

ALL_SIMILAR_SHOPPERS_SQL = f"""
WITH {USER_PRODUCTS_CTE}, members AS (SELECT product_id AS basket, user_id AS item FROM shopper_products), {PAIRS_CTE}
SELECT item_a AS user_a, item_b AS user_b, n AS n_shared, n / (n_a + n_b - n) AS jaccard
FROM pairs WHERE 5 * n >= 2 * (n_a + n_b - n)
"""

CHURN_LABELS_SQL = f"""
WITH {DATED_TRANSACTIONS_CTE},
visits AS (SELECT customer_id, day FROM dated WHERE customer_id IS NOT NULL),
dates AS (SELECT max(day) AS as_of, false AS is_backtest FROM visits UNION ALL SELECT max(day) - 84, true FROM visits)
SELECT as_of, customer_id, CASE WHEN is_backtest THEN max(day) <= as_of END AS churned
FROM visits, dates GROUP BY as_of, is_backtest, customer_id HAVING min(day) <= as_of
"""
