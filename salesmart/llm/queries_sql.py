"""DuckDB reference SQL giving the expected results of the corpus queries expressible in SQL."""

import string

_CASE_FOLD_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_CASE_FOLD_ARGS}), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY 1),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
        JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE one <> other AND 100 * shared >= 80 * (a.size + b.size - shared)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    (SELECT count(*) FROM links WHERE one = components.doc_id) AS n_links
FROM (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY 1) AS components
    LEFT JOIN sizes USING (doc_id)
"""

# The rule-based part of `url_verdicts`; the verdict is null for URLs that fall back to the model.
RULED_URLS = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
rests AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest FROM pages),
located AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), {_CASE_FOLD_ARGS}) AS host,
        regexp_extract(rest[length(host) + 1:], '^[^?#]*') AS path
    FROM rests)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM located LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
