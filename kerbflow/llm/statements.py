"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
      FROM documents)
WINDOW equal AS (PARTITION BY normal)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[first:first + 3], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

BACKOFF_SCORES_SQL = f"""
WITH trigrams AS (
    SELECT *, lag(word, 2) OVER along AS earlier, lag(word) OVER along AS previous
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents))
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, least(place - 1, 2) AS context,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS one,
           count(*) OVER (PARTITION BY previous, word)
               - count(*) OVER (PARTITION BY previous, word, doc_id) AS two,
           count(*) OVER (PARTITION BY earlier, previous, word)
               - count(*) OVER (PARTITION BY earlier, previous, word, doc_id) AS three
    FROM trigrams
), scores AS (
    SELECT doc_id, one, ln(CASE
        WHEN context = 2 AND three > 0 THEN three / lag(two) OVER along
        WHEN context > 0 AND two > 0 THEN pow(0.4, context - 1) * two / lag(one) OVER along
        ELSE pow(0.4, context) * greatest(one, 0.4) / total END) AS score
    FROM elsewhere WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (one = 0) AS n_unseen,
       coalesce(sum(score), 0) AS log_score, exp(-avg(score)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""
