"""DuckDB reference SQL for two corpus queries, using brute-force shingle and window comparison."""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^ \t\n\v\f\r]+') AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 4, 1)),
            lambda i: coalesce(array_to_string(words[i + 1:i + 5], ' '), ''))) AS shingle
        FROM split
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ), reached AS (
        FROM links
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
    )
    SELECT doc_id, (SELECT min(other) FROM reached r WHERE r.doc_id = links.doc_id) AS class_id,
        count(*) - 1 AS n_links
    FROM links GROUP BY doc_id"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (
        SELECT doc_id, {_WORDS} AS words FROM documents
    ), items AS (
        SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_WORDS} AS words,
            least(len(words), 10) AS size
        FROM benchmark WHERE size > 0
    ), windows AS (
        SELECT item_id, size, unnest(list_transform(range(len(words) - size + 1),
            lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
        FROM items
    ), stretches AS (
        SELECT doc_id, unnest(range(len(words) - size + 1)) AS first,
            unnest(list_transform(range(len(words) - size + 1),
                lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM docs)
    ), hits AS (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
        FROM stretches JOIN windows USING (phrase)
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
        count(place) > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
