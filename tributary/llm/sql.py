"""DuckDB SQL reference queries for the expected output of selected corpus jobs."""

KEPT_LINE_DIGESTS = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT doc_id, line, line_no, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.steps, other.steps)::BIGINT AS score
    FROM usable query JOIN usable other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
),
ranked AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT
        AS rank, vec_id, score
    FROM scored
)
SELECT * FROM ranked WHERE rank <= 10
"""

BM25_TOP_DOCUMENTS = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
uses AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM uses WHERE kind = 'document' GROUP BY ALL
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings),
norms AS (
    SELECT doc_id, 100 - 50 + 50 * sum(tf) * n_docs // n_terms AS m
    FROM postings, corpus GROUP BY doc_id, n_docs, n_terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_docs
),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM uses WHERE kind = 'item')
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""

URL_VERDICTS = """
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Requires two preceding CTEs: `listed` (every conv_id) and `turns` (conv_id, depth, role, text).
PREFIX_NODE_CTES = """
whole AS (
    SELECT conv_id, coalesce(list([role, text] ORDER BY depth) FILTER (depth > 0), []) AS said
    FROM listed LEFT JOIN turns USING (conv_id) GROUP BY conv_id
),
nodes AS (
    SELECT said[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(said) = depth), ''))
            AS ends_sha256
    FROM (SELECT *, unnest(range(len(said) + 1)) AS depth FROM whole) GROUP BY ALL
),
counted AS (
    SELECT nodes.*, coalesce(n_children, 0) AS n_children FROM nodes LEFT JOIN (
        SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children
        FROM nodes WHERE depth > 0 GROUP BY ALL
    ) USING (prefix)
),
subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (n_children = 0) AS n_leaves,
        coalesce(sum((n_convs - 1) * strlen(prefix[-1][2])), 0)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM counted) GROUP BY ALL
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children,
    n_leaves, saved_tokens, node.ends_sha256
FROM counted node JOIN subtrees USING (prefix)
LEFT JOIN nodes parent
    ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:node.depth - 1]
"""

SHARED_PREFIXES = f"""
WITH listed AS (SELECT DISTINCT conv_id FROM conversations),
turns AS (
    SELECT conv_id, role, text, row_number() OVER (
        PARTITION BY conv_id
        ORDER BY turn NULLS FIRST, sha256(concat_ws(':', strlen(role), role, text))) AS depth
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations)
),{PREFIX_NODE_CTES}"""
