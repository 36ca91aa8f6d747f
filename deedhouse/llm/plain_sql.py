"""DuckDB SQL reference implementations of selected corpus queries, written for clarity rather than speed."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, n, len(words) AS n_words, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM texts, lengths
), hits AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.start, doc.start + doc.n)) AS place
    FROM runs doc JOIN runs item USING (run)
    WHERE NOT doc.is_item AND item.is_item AND item.n = least(item.n_words, 10)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
