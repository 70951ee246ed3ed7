"""DuckDB reference SQL for testing the corpus queries, limited to the columns that can be computed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNIGRAM_SCORES = rf"""
WITH RECURSIVE checksums AS (
    SELECT doc_id, 0 AS bits, 4294967295 AS crc FROM documents
    UNION ALL
    SELECT doc_id, bits + 1,
           xor(crc >> 1, (xor(crc, ascii((doc_id::VARCHAR)[bits // 8 + 1]) >> bits % 8) & 1) * 3988292384)
    FROM checksums WHERE bits < 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
           unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE bits = 8 * length(doc_id::VARCHAR)
), counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS words FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token) GROUP BY ALL
"""

CORE_LICENSE_POSITIONS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([
        CASE words[n:n + 1] WHEN ['mit', 'license'] THEN 'mit' WHEN ['apache', 'license'] THEN 'apache'
             ELSE if(words[n:n + 2] = ['general', 'public', 'license'], 'gpl', NULL) END
        FOR n IN range(1, len(words) + 1)
    ]) AS license
    FROM split
)
SELECT doc_id, len(words) AS n_words, count(license) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE license IS NOT NULL) USING (doc_id) GROUP BY doc_id, n_words
"""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
