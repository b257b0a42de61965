"""Reference DuckDB SQL for two of the queries, used by the tests to validate the Spark results."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents)
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content FROM numbered
), widespread AS (
    SELECT content, true AS cut FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= 5
)
SELECT doc_id, count(cut) AS removed_lines,
       if(count(line) = 0, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (cut IS NULL), '')) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN widespread USING (content)
GROUP BY doc_id
"""
