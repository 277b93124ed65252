"""DuckDB SQL equivalents of the functions in ``queries`` that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_FINITE = "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"


def _top_k_inner_product_sql(vectors_sql: str, score_type: str) -> str:
    return f"""
WITH vectors AS ({vectors_sql})
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::{score_type} AS score
      FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
QUALIFY rank <= 20
"""


NEAREST_EMBEDDINGS = _top_k_inner_product_sql(
    f"""SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0""",
    "DOUBLE",
)

TOP_GRID_PRODUCTS = _top_k_inner_product_sql(
    f"""SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE {_FINITE}""",
    "BIGINT",
)

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, first_id, NULL) AS refers_to
FROM (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id,
             strlen(payload) >= 100 AND page_id > first_id AS is_revisit
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""

REPEATED_WINDOWS_REMOVED = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
              AS phrase
    FROM words
), starts AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
