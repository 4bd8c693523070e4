"""Brute-force DuckDB reference queries for testing the corpus jobs that can be expressed in SQL."""

# Expects `nodes (id)` and an edge list `links (a, b)` containing both directions of each edge.
_COMPONENTS = """
    reach (id, other) AS (
        SELECT id, id FROM nodes UNION SELECT id, b FROM reach JOIN links ON other = a),
    components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

_LOWER_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words,
            least(len(words), 13) AS size
        FROM benchmark),
    windows AS (
        SELECT item_id, size,
            unnest([array_to_string(words[i + 1:i + size], ' ')
                FOR i IN range(len(words) - size + 1)]) AS passage
        FROM items WHERE size > 0),
    passages AS (
        SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS place,
            unnest([array_to_string(words[i + 1:i + size], ' ')
                FOR i IN range(len(words) - size + 1)]) AS passage
        FROM docs, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM passages JOIN windows USING (size, passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
    nodes AS (
        SELECT doc_id AS id, list_distinct([array_to_string(words[i + 1:i + 4], ' ')
            FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
        FROM docs),
    uses AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
    links AS MATERIALIZED (
        SELECT x.id AS a, y.id AS b
        FROM uses x JOIN uses y USING (shingle)
        GROUP BY x.id, y.id, x.size, y.size
        HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
    {_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM nodes
        WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0),
    links AS MATERIALIZED (
        SELECT x.id AS a, y.id AS b
        FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
        WHERE x.id != y.id AND list_cosine_similarity(x.v, y.v) >= 0.98),
    {_COMPONENTS}
SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON id = a
GROUP BY id, component_id"""
