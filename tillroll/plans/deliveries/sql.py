"""DuckDB reference queries for the delivery load jobs."""

from tillroll.plans.sql import RECORDS_CTE, parse_date_sql, cast_field_sql

LOAD_LATE_TRANSACTIONS_SQL = f"""
WITH {RECORDS_CTE},
loaded AS (SELECT min(file_path) FROM csv_deliveries WHERE file_path LIKE 'transactions/%' GROUP BY content),
stored AS (
    SELECT t_dat, price, false AS late FROM fashion_transactions
    UNION ALL
    SELECT fields[1], {cast_field_sql(4, "DOUBLE")}, true FROM records
    WHERE place > 1 AND len(fields) = 4 AND file_path IN (FROM loaded))
SELECT date_trunc('month', {parse_date_sql()})::DATE AS month, count(*) FILTER (NOT late) AS n_before,
    count(*) FILTER (late) AS n_added, coalesce(sum(price), 0) AS revenue
FROM stored GROUP BY 1
"""

UPSERT_PRODUCT_CATALOG_SQL = f"""
WITH {RECORDS_CTE},
typed AS (
    SELECT *, {cast_field_sql(1, "BIGINT")} AS product_id, fields[2] AS product_name,
        {cast_field_sql(3, "BIGINT")} AS aisle_id, {cast_field_sql(4, "BIGINT")} AS department_id
    FROM records WHERE file_path LIKE 'products/%' AND place > 1 AND len(fields) = 4),
winners AS (
    SELECT product_id, product_name, aisle_id, department_id FROM typed
    WHERE product_id IS NOT NULL AND (aisle_id IS NULL) = (fields[3] IS NULL)
        AND (department_id IS NULL) = (fields[4] IS NULL)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY delivered_at DESC, file_path DESC, place DESC) = 1)
SELECT *, if(product_id IN (SELECT product_id FROM grocery_products), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT *, 'kept' FROM grocery_products ANTI JOIN winners USING (product_id)
"""
