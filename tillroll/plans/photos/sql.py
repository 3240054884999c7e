"""DuckDB reference queries for the photo jobs that do not decode images."""

from tillroll.plans.sql import CATALOGUE_CTE, pad_id_sql

ARTICLE_IMAGE_CATALOG_SQL = f"""
WITH {CATALOGUE_CTE},
sold AS (
    SELECT article_id, {pad_id_sql()} AS image_key, coalesce(prod_name, 'Unknown') AS prod_name, count(*) AS units
    FROM catalogue JOIN fashion_transactions USING (article_id) GROUP BY ALL)
SELECT sold.*, count(file_path) AS n_photos, min(file_path) AS file_path,
    arg_min(octet_length(content), file_path) AS n_bytes
FROM sold LEFT JOIN article_images
    ON split_part(file_path, '/', -1) = image_key || '.jpg' AND octet_length(content) > 0
GROUP BY ALL
"""
