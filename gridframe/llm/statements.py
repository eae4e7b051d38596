"""Reference SQL (DuckDB dialect) that the tests use to validate the queries expressible in plain SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
  FROM embeddings
  WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
  FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id AND len(q.steps) = len(v.steps)
  WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

REPEATED_PASSAGES_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS MATERIALIZED (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS MATERIALIZED (
  SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
  FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
  QUALIFY count(*) OVER ahead = 13
), repeats AS (
  SELECT doc_id, place, true AS repeated FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
  SELECT doc_id, place, word,
         count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) > 0 AS gone
  FROM words LEFT JOIN repeats USING (doc_id, place)
), shared(doc_id, place, size, name) AS (
  SELECT doc_id, place, 13::BIGINT, md5(passage) FROM windows
  QUALIFY min(doc_id) OVER (PARTITION BY passage) < max(doc_id) OVER (PARTITION BY passage)
  UNION ALL
  SELECT * FROM (
    SELECT a.doc_id, a.place, 2 * a.size, md5(a.name || b.name) AS doubled
    FROM shared a JOIN shared b ON a.doc_id = b.doc_id AND b.place = a.place + a.size
  ) QUALIFY min(doc_id) OVER (PARTITION BY doubled) < max(doc_id) OVER (PARTITION BY doubled)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       coalesce(any_value(longest), 0) AS longest_shared
FROM (SELECT doc_id FROM texts)
LEFT JOIN judged USING (doc_id)
LEFT JOIN (SELECT doc_id, max(size) AS longest FROM shared GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), words AS (
  SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
  FROM words
  WINDOW along AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(total - 2, 1)
), sizes AS MATERIALIZED (
  SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
  SELECT pair.doc_id, other
  FROM (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
  ) pair JOIN sizes a ON a.doc_id = pair.doc_id JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 90 * (a.size + b.size - common)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
  SELECT vec_id, label, embedding::DOUBLE[] AS point
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
  SELECT a.vec_id, b.vec_id AS other
  FROM vectors a JOIN vectors b ON a.label = b.label AND len(a.point) = len(b.point) AND a.vec_id <> b.vec_id
  WHERE list_cosine_similarity(a.point, b.point) >= 0.98
), reached(vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION
  SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""
