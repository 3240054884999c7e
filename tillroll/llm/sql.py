"""DuckDB reference SQL for the queries over ``documents``, to the extent they can be expressed in SQL."""

WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_COPY_COMPONENTS_SQL = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {WORDS_SQL.format(text=ASCII_LOWER_SQL)} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT common.doc_id, other_id FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
